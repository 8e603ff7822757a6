"""Tests for the feature encoder, checked against the equivalent Spark ML stages."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    MinMaxScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array

from millrace.operators.classification import fit_estimator
from millrace.operators.features import FeatureColumns, FeatureEncoder, fit_vocabulary
from millrace.sources.tables import local_table
from tests.support import assert_rows

SCHEMA = "id int, name string, twenty int, twenty_one int, size double, constant double"
COLUMNS = FeatureColumns(("name",), ("twenty", "twenty_one"), ("size", "constant"))


@pytest.fixture(scope="module")
def train(spark):
    rows = [(n, "bbaac"[n % 5], n % 20 - 5, n % 21, n / 3, 7.0) for n in range(100)]
    return local_table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def encoder(train):
    return FeatureEncoder.fit(train, COLUMNS)


def test_feature_vectors_match_spark_ml_pipeline(train, encoder):
    stages = [
        StringIndexer(inputCol="name", outputCol="rank"),
        VectorAssembler(inputCols=["rank", *COLUMNS.codes], outputCol="codes"),
        VectorIndexer(inputCol="codes", outputCol="indexed"),
        VectorAssembler(inputCols=list(COLUMNS.measures), outputCol="measures"),
        MinMaxScaler(inputCol="measures", outputCol="scaled"),
        VectorAssembler(inputCols=["indexed", "scaled"], outputCol="vector"),
    ]
    expected_df = Pipeline(stages=stages).fit(train).transform(train)
    assert_rows(
        encoder.encode(train).select("id", "features"),
        expected_df.select("id", vector_to_array("vector")).collect(),
    )


def test_reloaded_encoder_rejects_unseen_categories_and_does_not_clip(
    spark, replay, encoder
):
    rows = [
        (0, "c", 0, 500, 66.0, -1.0),
        (1, "unseen", 0, 0, 0.0, 7.0),
        (2, "a", 99, 0, 0.0, 7.0),
        (3, "a", 0, None, 0.0, 7.0),
        (4, "a", 0, 0, 0.0, math.nan),
    ]
    encoder.save(spark, replay.path("encoder"))
    loaded_encoder = FeatureEncoder.load(spark, replay.path("encoder"))
    encoded_df = loaded_encoder.encode(local_table(spark, rows, SCHEMA))
    vectors = dict(encoded_df.select("id", "features").collect())
    assert vectors == {0: [2, 0, 500, 2, 0.5], 1: None, 2: None, 3: None, 4: None}


@pytest.mark.parametrize("small", [2, 3])
def test_in_memory_and_distributed_vocabulary_rankings_match(train, small):
    assert_rows(fit_vocabulary(train, "name", small), [("a", 0), ("b", 1), ("c", 2)])


def test_fit_estimator_accepts_spark_ml_classifier(train):
    labelled_df = train.selectExpr("*", "int(size > 16) AS label")
    classifier = RandomForestClassifier(numTrees=5, featureSubsetStrategy="all", seed=0)
    scored_df = fit_estimator(labelled_df, COLUMNS, classifier).score(labelled_df)
    assert scored_df.filter("prediction = label").count() >= 95
