"""Train/test splitting. The split is stored as a column, so no row is dropped or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, rand, when

from millrace.functions.sql_text import identifier

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def in_hash_sample(key: str, fraction: float) -> Column:
    """Check whether the MD5 of the key as a string is in the lowest ``fraction`` of the hash space.

    The result depends only on the key, so it is stable across reruns and data growth, and is
    reproducible in other systems: a fraction of 0.7 selects hex digests below ``b333``.
    """
    if fraction >= 1:
        return lit(True)
    return expr(f"md5(string({identifier(key)})) < '{int(fraction * 16**4):04x}'")


def random_fraction(seed: int, key: str | None = None) -> Column:
    """Return a uniform random value in [0, 1) for each row.

    With a ``key``, the value is a seeded hash of it and is stable under repartitioning and
    recomputation. Without one, it is reproducible only if the partitions stay the same.
    """
    if key is None:
        return rand(seed)
    return expr(
        f"shiftrightunsigned(xxhash64({seed:d}L, {identifier(key)}), 11) / power(2, 53)"
    )


def _with_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def hash_split(df: DataFrame, key: str, train_fraction: float) -> DataFrame:
    """Add a ``split`` column that assigns each row to train or test by the hash of its key."""
    return _with_split(df, in_hash_sample(key, train_fraction))


def random_split(
    df: DataFrame, train_fraction: float, seed: int, key: str | None = None
) -> DataFrame:
    """Add a ``split`` column: train with probability ``train_fraction``, otherwise test."""
    return _with_split(df, random_fraction(seed, key) < train_fraction)


def split_counts(df: DataFrame) -> dict[str, int]:
    """Return the row count for each ``split``."""
    return {"train": 0, "test": 0, **dict(df.groupBy("split").count().collect())}
