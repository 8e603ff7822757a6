"""Encode columns as feature vectors, using statistics fitted on the training data only.

The output matches Spark ML's StringIndexer, VectorIndexer and MinMaxScaler. Those aren't used
because they are fitted sequentially, collect every label to the driver, and can't flag a row with
an unseen category without assigning it an index, dropping it or failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    expr,
    lit,
    nullifzero,
    row_number,
    when,
)

from millrace import storage
from millrace.concurrency import run_concurrently
from millrace.functions.numbers import is_finite
from millrace.functions.sql_text import identifier
from millrace.operators.ordering import running_totals
from millrace.scratch import materialize
from millrace.sources.tables import local_table

MAX_CATEGORIES = 20

# Vocabularies of up to this many labels are ranked on the driver; larger ones stay distributed.
_SMALL_VOCABULARY_LIMIT = 10_000
_VOCABULARY_SCHEMA = "label string, rank bigint"


def _label_counts(df: DataFrame, column: str) -> DataFrame:
    labels = df.selectExpr(f"{identifier(column)} AS label").filter("label IS NOT NULL")
    return labels.groupBy("label").agg(expr("count(*) AS rows"))


def index_strings(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``label`` in the column with its count (``rows``) and 0-based ``rank``.

    Labels are ranked by descending frequency, with ties broken by code point order.
    """
    labels = _label_counts(df, column).withColumn("labels", lit(1))
    ranked = running_totals(labels, [desc("rows"), "label"], ["labels"])
    return ranked.selectExpr("label", "rows", "labels_so_far - 1 AS rank")


def fit_vocabulary(
    df: DataFrame, column: str, small: int = _SMALL_VOCABULARY_LIMIT
) -> DataFrame:
    """Materialize ``label`` and ``rank`` as in ``index_strings``, with no lineage to ``df``."""
    top_labels = (
        _label_counts(df, column).orderBy(desc("rows"), "label").take(small + 1)
    )
    if len(top_labels) > small:
        return materialize(index_strings(df, column).drop("rows"))
    ranks = [(row.label, rank) for rank, row in enumerate(top_labels)]
    return local_table(df.sparkSession, ranks, _VOCABULARY_SCHEMA)


def _distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot(
        [], [identifier(name) for name in columns], "feature", "value"
    )
    return unpivoted.filter("value IS NOT NULL").distinct()


def _first_values(values: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` values per feature, ordered with zero first and then ascending.

    Each task applies the limit locally before the shuffle.
    """
    window = Window.partitionBy("feature").orderBy(expr("value != 0"), "value")
    return values.withColumn("place", row_number().over(window)).filter(
        f"place <= {limit:d}"
    )


def index_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Detect which numeric columns are categorical and index their values.

    Returns one row per value for a categorical feature, and one row with a null value otherwise.
    """
    values = _distinct_values(df, columns)
    features = local_table(
        df.sparkSession, [(name,) for name in columns], "feature string"
    )
    cardinalities = features.join(
        values.groupBy("feature").count(), "feature", "left"
    ).selectExpr(
        "feature",
        f"coalesce(count <= {max_categories:d}, false) AS categorical",
        "coalesce(count, 0) AS distinct_values",
    )
    indexed = _first_values(values, max_categories).withColumn("categorical", lit(True))
    return cardinalities.join(indexed, ["feature", "categorical"], "left").selectExpr(
        "feature",
        "value",
        "categorical",
        "distinct_values",
        "place - 1 AS category_index",
    )


def _fit_categories(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, list[float]]:
    if not columns:
        return {}
    values_by_feature: dict[str, list[float]] = {name: [] for name in columns}
    rows = _first_values(_distinct_values(df, columns), limit + 1).collect()
    for row in sorted(rows, key=lambda row: row.place):
        values_by_feature[row.feature].append(row.value)
    return {
        name: values
        for name, values in values_by_feature.items()
        if len(values) <= limit
    }


def _fit_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    min_max_exprs = (
        f"array(min({name}), max({name}))" for name in map(identifier, columns)
    )
    return dict(zip(columns, df.selectExpr(*min_max_exprs).first())) if columns else {}


@dataclass(frozen=True)
class FeatureColumns:
    """The input columns of a feature vector, in vector order.

    ``labels`` are string columns, encoded by frequency rank. ``codes`` are numeric columns, indexed
    (zero first, then ascending) if they have low cardinality and passed through otherwise.
    ``measures`` are min-max scaled using their range in the training data.
    """

    labels: Sequence[str] = ()
    codes: Sequence[str] = ()
    measures: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """All column names, in vector order."""
        return [*self.labels, *self.codes, *self.measures]


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes feature columns using fitted vocabularies, categories and min-max bounds."""

    columns: FeatureColumns
    vocabularies: Mapping[str, DataFrame]
    categories: Mapping[str, Sequence[float]]
    bounds: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: FeatureColumns,
        max_categories: int = MAX_CATEGORIES,
    ) -> FeatureEncoder:
        """Fit the feature statistics in concurrent jobs, each reading only the columns it needs."""
        categories, bounds, *vocabularies = run_concurrently(
            train.sparkSession,
            [
                partial(_fit_categories, train, columns.codes, max_categories),
                partial(_fit_bounds, train, columns.measures),
                *(partial(fit_vocabulary, train, name) for name in columns.labels),
            ],
        )
        return cls(columns, dict(zip(columns.labels, vocabularies)), categories, bounds)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features``, an array of doubles.

        It is null if any input is null, non-finite, or a category not seen during training.
        """
        rank_cols = [
            f"_rank_{position}" for position in range(len(self.columns.labels))
        ]
        for name, rank_col in zip(self.columns.labels, rank_cols):
            vocabulary = self.vocabularies[name].toDF("_label", rank_col)
            df = df.join(vocabulary, col(name) == col("_label"), "left").drop("_label")
        categorical = [*map(col, rank_cols), *map(self._code, self.columns.codes)]
        is_valid = reduce(and_, map(is_finite, [*categorical, *self.columns.measures]))
        features = [*categorical, *map(self._measure, self.columns.measures)]
        vector = array(*(feature.cast("double") for feature in features))
        return df.withColumn("features", when(is_valid, vector)).drop(*rank_cols)

    def _code(self, name: str) -> Column:
        if name not in self.categories:
            return col(name)
        return (
            nullifzero(array_position(lit(list(self.categories[name])), col(name))) - 1
        )

    def _measure(self, name: str) -> Column:
        low, high = self.bounds[name]
        return lit(0.5) if low == high else (col(name) - low) / (high - low)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder to a new directory."""
        state = {
            "columns": asdict(self.columns),
            "categories": self.categories,
            "bounds": self.bounds,
        }
        storage.write_metadata(spark, f"{path}/statistics.json", state)
        for position, name in enumerate(self.columns.labels):
            self.vocabularies[name].write.parquet(f"{path}/vocabulary-{position}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder written by ``save``."""
        state = storage.read_metadata(spark, f"{path}/statistics.json")
        columns = FeatureColumns(
            **{kind: tuple(names) for kind, names in state["columns"].items()}
        )
        vocabularies = {
            name: spark.read.schema(_VOCABULARY_SCHEMA).parquet(
                f"{path}/vocabulary-{position}"
            )
            for position, name in enumerate(columns.labels)
        }
        return cls(columns, vocabularies, state["categories"], state["bounds"])
