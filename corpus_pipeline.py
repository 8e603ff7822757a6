"""Pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes a Spark session, the previous stage's output, and the directory of the input
tables. Run it with ``spark-submit corpus_pipeline.py DATA_DIR TARGET``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from millrace.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    packed,
    read_training_labels,
    restore_columns,
)
from millrace.llm.decontamination import find_contamination
from millrace.llm.line_dedup import remove_similar_lines
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.tokenization import load_vocabulary, tokenize
from millrace.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from millrace.scratch import Workspace
from millrace.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    scored_df = score_toxicity(packed(docs), model)
    return restore_columns(scored_df.filter(col("toxicity") < THRESHOLD), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents that become blank as a result."""
    deduped_df = remove_similar_lines(packed(docs))
    is_modified = size("removed_lines") > 0
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, length).otherwise(col("row.n_chars"))
        filtered_df = filtered_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return restore_columns(filtered_df, docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with the benchmark."""
    flagged_df = find_contamination(packed(docs), BENCHMARK.read(spark, sf_dir))
    return restore_columns(flagged_df.filter("NOT contaminated"), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece token ids that decode back to it."""
    return tokenize(docs, load_vocabulary()).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("tokenization", encode_texts),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing intermediate results as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_outputs = []
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("target", help="the new Parquet folder to write to")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run_pipeline(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
