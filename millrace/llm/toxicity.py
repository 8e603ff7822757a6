"""Train a toxicity classifier on labelled documents and score a corpus with it.

The model is defined in ``subword_bags``. Spark takes a bounded sample, selects the subwords that
discriminate between the labels, and vectorizes the sample as sparse bags of those subwords. Only
the bags are collected to the driver for training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    octet_length,
    xxhash64,
)

from millrace.llm.arrays import (
    sizes_to_offsets,
    rebatch_by_size,
    sizes_to_group_ids,
    release_memory,
)
from millrace.llm.corpus import text_or_empty
from millrace.llm.subword_bags import Bags, Classifier, Words, train
from millrace.scratch import Workspace

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MAX_SAMPLE_BYTES = 64 << 20
MAX_SUBWORDS = 20_000
MAX_BAG_ENTRIES = 2_000_000

_CHUNK_BYTES = 1 << 20
# A subword is selected if its absolute log lift and G-test statistic reach these thresholds. The
# top-ranked subwords are exempt from the G-test so that a small sample still yields a model.
_MIN_LOG_LIFT = 1.5
_MIN_EVIDENCE = 16.0
_ALWAYS_KEPT = 100


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts in hash order, up to the row or byte limit."""
    doc_labels = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max((col("toxic").cast("int") > 0).cast("int")).alias("label")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sample_keys = (
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(doc_labels, "doc_id")
        .groupBy("draw")
        .agg(*(F.max(name).alias(name) for name in ("doc_id", "size", "label")))
        .filter(col("size") <= max_bytes)
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    sample_keys = sample_keys.filter(
        pc.less_equal(pc.cumulative_sum(sample_keys["size"].cast("int64")), max_bytes)
    )
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sample_keys)), ["doc_id", "draw"]
    )
    return sample.dropDuplicates(["draw"]).select("draw", "label", "text")


def _count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        counts = Words(chunk["text"]).tally(chunk["label"].to_numpy())
        yield pa.record_batch(list(counts), ["subword", "clean", "toxic"])


def _select_informative_subwords(workspace: Workspace, sample: DataFrame) -> np.ndarray:
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    partial_counts = sample.mapInArrow(
        _count_subwords, "subword bigint, clean double, toxic double"
    )
    counts = workspace.store(partial_counts.groupBy("subword").agg(*sums))
    total_clean, total_toxic = counts.agg(*sums).first()
    if not total_clean or not total_toxic:
        return np.empty(0, np.int64)
    frequency = col("clean") + col("toxic")
    toxic_prior = total_toxic / (total_clean + total_toxic)
    priors = {"clean": 1 - toxic_prior, "toxic": toxic_prior}
    clean_rate, toxic_rate = (col(name) / prior + 1 for name, prior in priors.items())
    g_statistic = sum(
        coalesce(2 * col(name) * log(col(name) / (frequency * prior)), lit(0))
        for name, prior in priors.items()
    )
    top_subwords = (
        counts.filter(F.abs(log(toxic_rate / clean_rate)) >= _MIN_LOG_LIFT)
        .select("subword", frequency.alias("uses"), g_statistic.alias("evidence"))
        .orderBy(desc("evidence"), "subword")
        .limit(MAX_SUBWORDS)
        .toArrow()
    )
    subwords, frequency, g_statistic = (
        column.to_numpy() for column in top_subwords.columns
    )
    is_informative = (g_statistic >= _MIN_EVIDENCE) | (
        np.arange(len(top_subwords)) < _ALWAYS_KEPT
    )
    return subwords[is_informative & (np.cumsum(frequency) <= MAX_BAG_ENTRIES)]


def _build_bags(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        bags = Words(chunk["text"]).bags(vocabulary)
        offsets = sizes_to_offsets(np.bincount(bags.row, minlength=len(chunk)))
        indices, weights = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (bags.slot, bags.share)
        )
        examples = chunk.drop_columns(["text"])
        yield examples.append_column("slots", indices).append_column("shares", weights)


def _fit(examples: DataFrame, vocabulary: np.ndarray, seed: int) -> Classifier:
    table = examples.toArrow().sort_by("draw")
    indices, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("slots", "shares")
    )
    rows = sizes_to_group_ids(pc.list_value_length(table["slots"]).to_numpy())
    bags = Bags(rows, indices, weights, len(table))
    return train(vocabulary, bags, table["label"].to_numpy(), seed=seed)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> Classifier:
    """Train on at most ``max_examples`` labelled documents and ``max_sample_bytes`` of text.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are
    ignored. Texts are deduplicated, and a text is toxic if any of its labels is 1. Unless both
    classes are present, the model predicts a constant score: that of the only class, or a low one
    if there are no labels. Training is deterministic for the same rows and seed.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.store(
            _sample_examples(docs, labels, max_examples, max_sample_bytes)
        )
        vocabulary = _select_informative_subwords(workspace, sample)
        examples = sample.mapInArrow(
            partial(_build_bags, vocabulary=vocabulary),
            "draw bigint, label int, slots array<bigint>, shares array<double>",
        )
        model = _fit(examples, vocabulary, seed)
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic. Each text is scored independently.

    Null or empty text scores the same as text with no in-vocabulary subwords. Long texts are never
    truncated, and duplicate rows get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(**broadcast_model.value)
        for chunk in rebatch_by_size(
            (pa.record_batch({"text": texts}) for texts in batches), _CHUNK_BYTES
        ):
            yield pa.array(classifier.score(chunk["text"]))

    # Mark the UDF nondeterministic so the optimizer doesn't inline it in a filter and run it twice.
    return docs.withColumn(
        "toxicity", score_texts.asNondeterministic()(text_or_empty())
    )
