"""Per-row reports that run each operator over a full stored corpus with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from millrace.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABEL_FOLDS,
    held_out,
    read_training_labels,
    text_or_empty,
)
from millrace.llm.decontamination import find_contamination
from millrace.llm.language_model import score_documents
from millrace.llm.line_dedup import remove_similar_lines
from millrace.llm.near_duplicates import group_near_duplicates
from millrace.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from millrace.llm.repeats import remove_repeats
from millrace.llm.secret_scan import CORE_RULES, find_secrets
from millrace.llm.spans import total_length
from millrace.llm.tokenization import decode, load_vocabulary, tokenize
from millrace.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from millrace.llm.vector_search import quantize, top_k
from millrace.operators.partitioning import ensure_parallelism
from millrace.scratch import create_scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(DOCUMENTS.read(spark, data_dir))


def _span_report(spans: str, core_kinds: Sequence[str]) -> list[Column]:
    """Return a count per core kind, a hash of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(column: Column | str) -> Column:
        parts = transform(
            column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity with a model trained on 6/7 of them."""
    scores = score_documents(_read_documents(spark, data_dir), training=~held_out(7))
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    overlap = find_contamination(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document as repeated 400-byte substrings, and hash the rest."""
    n_removed = total_length(col("repeats")).cast("bigint")
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each text and report their line numbers."""
    deduplicated = remove_similar_lines(_read_documents(spark, data_dir))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select("doc_id", "text", n_removed, "removed_lines")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text with SentencePiece and check that the ids decode to the original text."""
    vocabulary = load_vocabulary()
    round_trip = (decode("token_ids", vocabulary) == text_or_empty()).alias(
        "round_trip"
    )
    encoded = tokenize(_read_documents(spark, data_dir), vocabulary)
    return encoded.select("doc_id", "n_tokens", "token_ids", round_trip)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, starting from an empty ledger."""
    findings = find_secrets(
        _read_documents(spark, data_dir), create_scratch_folder(spark)
    )
    return findings.select(
        "doc_id", *_span_report("secrets", [rule.kind for rule in CORE_RULES])
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 3/4 of them."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document, with a score for each span."""
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *_span_report(
            "personal_data", [recognizer.kind for recognizer in CORE_RECOGNIZERS]
        ),
        col("personal_data.score").alias("scores"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest other vectors to every 100th embedding by quantised inner product."""
    vectors = EMBEDDINGS.read(spark, data_dir).withColumn(
        "vector", quantize("embedding")
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors)
