"""Next-day forecasting for multiple series, with one model table row per series.

A model consists of the series' scaler (``price_min``, ``price_max``) and the weights (``units``,
``bias``) of the network defined in ``lstm``. To score, join the model table and apply a column
expression.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    element_at,
    expr,
    lit,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from millrace import storage
from millrace.functions.numbers import logistic
from millrace.functions.text import ColumnOrName
from millrace.operators import lstm
from millrace.operators.timeseries import scale, unscale
from millrace.scratch import cached, materialize
from millrace.sources.tables import as_struct, local_table

_SCALER_SCHEMA = "price_min double, price_max double"
_NETWORK_SCHEMA = """units array<struct<
    wi: double, bi: double, wc: double, bc: double, wo: double, bo: double, v: double
>>, bias double"""
_ERRORS_SCHEMA = "train_mse double, naive_mse double"

SCALER_COLUMNS = ("price_min", "price_max")
MODEL_SCHEMA = f"series string, {_SCALER_SCHEMA}, {_NETWORK_SCHEMA}"
FITTED_SCHEMA = (
    f"series string, pairs int, {_SCALER_SCHEMA}, {_NETWORK_SCHEMA}, {_ERRORS_SCHEMA}"
)
EPOCH_SCHEMA = f"epoch int, pairs bigint, {_NETWORK_SCHEMA}, {_ERRORS_SCHEMA}"

# Number of networks trained together in a task: large enough to amortise NumPy's call overhead,
# small enough for the working arrays to fit in the CPU cache.
_NETWORKS_PER_BATCH = 256

# Approximate number of pairs needed to justify a task's overhead when training the shared model.
_PAIRS_PER_TASK = 50_000

_PACKED_POINTS_SCHEMA = StructType([StructField("numbers", BinaryType())])


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    units: int = 4
    epochs: int = 100
    batch_size: int = 5
    learning_rate: float = 0.001


def _network_output(x: Column) -> Column:
    def add_unit_output(acc: Column, unit: Column) -> Column:
        input_gate = logistic(unit.wi * x + unit.bi)
        candidate = logistic(unit.wc * x + unit.bc)
        output_gate = logistic(unit.wo * x + unit.bo)
        return acc + unit.v * output_gate * logistic(input_gate * candidate)

    return aggregate("units", col("bias"), add_unit_output)


def forecast_each(prices: ColumnOrName) -> Column:
    """Forecast the next-day price for each array element. The row must have the model columns."""
    outputs = transform(
        transform(prices, lambda price: scale(price, *SCALER_COLUMNS)), _network_output
    )
    return transform(outputs, lambda y: unscale(y, *SCALER_COLUMNS))


def forecast(price: ColumnOrName) -> Column:
    """Forecast the next-day price from a single price."""
    return forecast_each(array(price))[0]


def forecast_path(price: ColumnOrName, steps: int) -> Column:
    """Return an array of the next ``steps`` prices, each forecast from the previous one."""
    path = aggregate(
        array_repeat(lit(0), steps),
        array(price),
        lambda acc, _: array_append(acc, forecast(element_at(acc, -1))),
    )
    return F.slice(path, 2, steps)


def save_models(models: DataFrame, model_dir: str) -> None:
    """Atomically publish the networks and scalers as the current version in ``model_dir``."""
    storage.publish_version(models.sparkSession, model_dir, models.write.parquet)


def load_models(
    spark: SparkSession, model_dir: str, schema: str = MODEL_SCHEMA
) -> DataFrame:
    """Load the current models from ``model_dir``, which may also be a plain Parquet table."""
    return spark.read.schema(schema).parquet(storage.current_version(spark, model_dir))


def fit_models(
    pairs: DataFrame, seed: int, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train one network per series and return the models with their training errors.

    ``pairs`` has ``series``, ``day``, the scaled ``x`` and ``y``, and the series' scaler. A series
    has at most one pair per day, so its collected list is bounded by the number of days. Each
    network depends only on its series' pairs, the series name and ``seed``.
    """
    schema = to_arrow_schema(as_struct(FITTED_SCHEMA))
    hyperparams = asdict(config)
    train_each = lstm.train_each
    evaluate = lstm.evaluate
    as_record = lstm.as_record

    def fit_group(group: pa.RecordBatch) -> pa.RecordBatch:
        models = group.drop_columns(["points"]).to_pylist()
        points = [cell.values.to_numpy().reshape(-1, 2) for cell in group["points"]]
        rngs = [
            np.random.default_rng([seed, zlib.crc32(m["series"].encode())])
            for m in models
        ]
        for model, xy, weights in zip(
            models, points, train_each(points, rngs, **hyperparams).T
        ):
            errors = evaluate(weights[:, None], xy[:, :1])[0] - xy[:, 1:]
            model.update(as_record(weights), train_mse=np.mean(errors**2))
        return pa.RecordBatch.from_pylist(models, schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([("pairs", "descending")])
            for start in range(0, len(batch), _NETWORKS_PER_BATCH):
                yield fit_group(sorted_batch.slice(start, _NETWORKS_PER_BATCH))

    sorted_points_expr = "sort_array(collect_list(struct(day, array(x, y) AS point)))"
    series_df = pairs.groupBy("series", "price_min", "price_max").agg(
        expr("int(count(*)) AS pairs"),
        expr("avg((x - y) * (x - y)) AS naive_mse"),
        expr(f"flatten({sorted_points_expr}.point) AS points"),
    )
    return series_df.repartition(_num_training_tasks(pairs.sparkSession)).mapInArrow(
        fit_partition, FITTED_SCHEMA
    )


def _num_training_tasks(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count.

    Training costs far more per byte than adaptive query execution assumes when sizing tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def fit_shared_model(
    pairs: DataFrame, seed: int, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train one network on the ``x`` and ``y`` of all pairs; return its state after each epoch.

    An epoch is one distributed pass over all pairs and one damped Gauss-Newton step (Levenberg,
    1944; Marquardt, 1963), which is rejected unless it reduces the error. Each task returns one
    small matrix of partial sums, so the result doesn't depend on partitioning.
    """
    spark = pairs.sparkSession
    points = materialize(pairs.select("x", "y"))
    num_pairs, naive_mse = points.selectExpr(
        "count(*)", "avg((x - y) * (x - y))"
    ).first()
    if num_pairs == 0:
        return local_table(spark, [], EPOCH_SCHEMA)

    history = []
    num_tasks = min(_num_training_tasks(spark), math.ceil(num_pairs / _PAIRS_PER_TASK))
    with cached(_pack_points(points.repartition(num_tasks))) as packed_df:
        weights = lstm.initial_weights(np.random.default_rng(seed), config.units)
        moments, damping = _error_moments(packed_df, weights) / num_pairs, 1e-2
        for epoch in range(1, config.epochs + 1):
            damped_hessian = moments[:-1, :-1] + damping * np.eye(len(weights))
            trial_weights = weights - np.linalg.solve(damped_hessian, moments[-1, :-1])
            trial_moments = _error_moments(packed_df, trial_weights) / num_pairs
            if trial_moments[-1, -1] < moments[-1, -1]:
                weights, moments, damping = (
                    trial_weights,
                    trial_moments,
                    max(damping / 3, 1e-8),
                )
            else:
                damping *= 4
            network = lstm.as_record(weights).values()
            history.append((epoch, num_pairs, *network, moments[-1, -1], naive_mse))
    return local_table(spark, history, EPOCH_SCHEMA)


def _pack_points(points: DataFrame) -> DataFrame:
    """Pack each batch of points into one binary row to avoid converting it on every epoch."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"numbers": [np.stack([batch["x"], batch["y"]]).tobytes()]}
            )

    return points.mapInArrow(pack_batches, _PACKED_POINTS_SCHEMA)


def _error_moments(packed_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum ``lstm.error_moments`` over all packed points, collecting one matrix per partition."""
    size = len(weights) + 1
    error_moments = lstm.error_moments

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for block in batch["numbers"]:
                total += error_moments(
                    weights, *np.frombuffer(block.as_py()).reshape(2, -1)
                )
        yield pa.record_batch({"numbers": [total.tobytes()]})

    partial_sums = packed_df.mapInArrow(sum_moments, _PACKED_POINTS_SCHEMA).collect()
    return sum(np.frombuffer(row.numbers).reshape(size, size) for row in partial_sums)
