"""Incremental credential scanning across every version of every file.

Each text is identified by its SHA-256 content hash, the *blob*. A ledger records which rule
versions have scanned each blob, along with their findings. A scan processes only the (blob, rule
version) pairs missing from the ledger, so unchanged, renamed and duplicate files cost only a hash,
and changing a rule reruns only that rule. The ledger stores positions, never the secrets
themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from millrace import storage
from millrace.llm.corpus import unique_column_name, text_or_empty
from millrace.llm.spans import find_matches, sort_spans
from millrace.scratch import materialize
from millrace.sources.tables import local_table

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, kind: string, start: int, `end`: int>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    A secret is a match of ``pattern`` whose ``group`` (0 for the whole match) has at least
    ``min_length`` characters. ``clues`` are optional prefilter substrings: every match must contain
    one of them.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = repr((self.pattern, self.clues, self.group, self.min_length))
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


CORE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        clues=(":", "="),
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", ("AKIA",)),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Adds the published formats of private keys, common service tokens and passwords in URLs.
RULES = (
    *CORE_RULES,
    Rule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
        ("-----BEGIN",),
    ),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}", ("_",)),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ("eyJ",)),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", ("://",)),
)


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the entries of all completed scans: each blob's applied rule versions and findings."""
    if not storage.list_names(spark, ledger_dir):
        return local_table(spark, [], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_dir}/scan-*")


def _collect_per_blob(entries: DataFrame, column: str) -> DataFrame:
    """Merge an array column per blob, removing duplicates written by concurrent scans."""
    merged = array_distinct(flatten(collect_list(column)))
    return entries.filter(size(column) > 0).groupBy("blob").agg(merged.alias(column))


def _apply_rule(rule: Rule) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(secret if rule.group else match["value"]) >= rule.min_length

    def to_finding(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            lit(rule.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        )

    matches = F.filter(
        find_matches(col("text"), rule.pattern, rule.clues), meets_min_length
    )
    is_pending = array_contains("rule_versions", rule.version)
    return when(is_pending, transform(matches, to_finding)).otherwise(array())


def update_ledger(
    docs: DataFrame, ledger_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Apply each rule to the blobs it has not yet scanned and return the new ledger entries.

    Entries are published to ``ledger_dir`` atomically, so a failed scan leaves no partial output.
    """
    spark = docs.sparkSession
    scanned = _collect_per_blob(read_ledger(spark, ledger_dir), "rule_versions")
    blobs = docs.select(_content_hash().alias("blob"), text_or_empty().alias("text"))
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("rule_versions", array())
    )
    entries = (
        blobs.dropDuplicates(["blob"])
        .join(scanned, "blob", "left")
        .withColumn("rule_versions", pending_versions)
        .filter(size("rule_versions") > 0)
        .select(
            "blob", "rule_versions", concat(*map(_apply_rule, rules)).alias("findings")
        )
    )
    scan_name = f"scan-{storage.new_load_id()}"
    path = storage.publish_once(spark, ledger_dir, scan_name, entries.write.parquet)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def find_secrets(
    docs: DataFrame, ledger_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the ledger and add a ``secrets`` array of ``(kind, start, end)`` spans to every row.

    ``docs`` requires only a ``text`` column; paths, revisions and ids pass through. Offsets are in
    code points. Spans are sorted by start, with ties broken by rule order. Matches of the same rule
    never overlap, and a match that is too short is dropped without being rescanned. Null or empty
    text has no secrets, texts are never truncated, and identical texts get identical results.
    """
    update_ledger(docs, ledger_dir, rules)
    current = F.filter(
        "findings", lambda f: f["rule_version"].isin([r.version for r in rules])
    )
    spans = transform(current, lambda finding: finding.dropFields("rule_version"))
    join_key = unique_column_name(docs, "blob")
    spans_col = unique_column_name(docs, "found")
    findings = _collect_per_blob(
        read_ledger(docs.sparkSession, ledger_dir), "findings"
    ).select(
        col("blob").alias(join_key),
        sort_spans(spans, [r.kind for r in rules]).alias(spans_col),
    )
    # Materialize first: Spark only splits a skewed join key if neither side is an aggregation.
    joined = docs.withColumn(join_key, _content_hash()).join(
        materialize(findings), join_key, "left"
    )
    return joined.withColumn("secrets", coalesce(spans_col, array())).drop(
        join_key, spans_col
    )
