"""Tests for the toxicity classifier on unseen texts and spellings. All insults are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.llm import queries
from millrace.llm.corpus import DOCUMENTS, LABEL_FOLDS, LABELS, held_out
from millrace.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from millrace.sources.tables import local_table
from tests.llm.corpora import corpus, in_order, edge_case_rows, generate_text
from tests.support import assert_rows, store

INSULTS = ("blockheaded", "nincompoop", "dunderhead")
ROWS = [
    (n, f"{generate_text(n, 40)} {INSULTS[n % 3] * (n % 5 == 0)}") for n in range(300)
]
LABEL_ROWS = [(n, 0, int(n % 5 == 0)) for n in range(300)]


def fit(spark, rows, labels, **limits):
    return fit_toxicity(
        corpus(spark, rows), local_table(spark, labels, LABELS.schema), **limits
    )


def scores(spark, model, rows):
    return [
        row.toxicity
        for row in in_order(score_toxicity(corpus(spark, rows), model), rows)
    ]


def test_flags_unseen_misspellings_but_not_edge_case_rows(spark):
    noisy_labels = [
        (None, 0, 1),
        (1, 0, None),
        (9001, 0, 0),
        (9004, 0, 0),
        (0, 0, 0),
        (77777, 0, 1),
    ]
    model = fit(spark, ROWS + edge_case_rows(), LABEL_ROWS + noisy_labels)
    misspelled = ["blockhedded", "Ninc0mpoop!", "dunderheeead"]
    unseen = [
        (n, f"{generate_text(-n, 20)} {word} {word}")
        for n, word in enumerate(misspelled)
    ]
    assert min(scores(spark, model, unseen)) > THRESHOLD
    assert all(
        0 <= score < THRESHOLD for score in scores(spark, model, edge_case_rows())
    )
    assert scores(spark, model, []) == []


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    model_a, model_b = (
        fit(spark, rows, LABEL_ROWS, max_examples=80) for rows in (ROWS, ROWS[::-1])
    )
    assert len(model_a.vocabulary) and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )
    assert len(fit(spark, ROWS, LABEL_ROWS, max_sample_bytes=250).vocabulary) == 0


@pytest.mark.parametrize(
    "labelled, toxic", [([], False), (LABEL_ROWS[1:5], False), (LABEL_ROWS[::5], True)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labelled, toxic):
    (score,) = set(scores(spark, fit(spark, ROWS, labelled), ROWS[:10]))
    assert (score >= THRESHOLD) == toxic


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    # The next scale factor has enough toxic documents to measure precision and recall.
    larger_data_dir = str(Path(data_dir).with_name("sf0.1"))
    held_out_df = queries.toxicity_scores(spark, larger_data_dir).filter("held_out")
    predictions = held_out_df.join(
        LABELS.read(spark, larger_data_dir), "doc_id"
    ).collect()
    true_positives = sum(row.predicted * row.toxic for row in predictions)
    assert true_positives >= 0.9 * sum(row.toxic for row in predictions) > 50
    assert true_positives >= 0.9 * sum(row.predicted for row in predictions)


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, data_dir, tmp_path
):
    baseline_df = queries.toxicity_scores(spark, data_dir)
    labels_df = LABELS.read(spark, data_dir)
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(held_out(LABEL_FOLDS).cast("int") - col("toxic"))
    )
    store(tmp_path, LABELS, flipped_df.collect())
    store(
        tmp_path,
        DOCUMENTS,
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text").collect(),
    )
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), baseline_df.collect())
