"""Tests for secret and PII detection, checked against plain regular expressions.

All credentials, addresses and numbers in this file are synthetic test data.
"""

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, inline

from millrace.llm import queries
from millrace.llm.corpus import DOCUMENTS
from millrace.llm.personal_data import find_personal_data
from millrace.llm.secret_scan import RULES, find_secrets, update_ledger
from millrace.llm.spans import redact
from millrace.sources.tables import local_table
from tests.llm.corpora import corpus, in_order, edge_case_rows, read_stored_rows
from tests.support import assert_rows, get_physical_plan, store


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(float(part) <= 255 for part in m[0].split(".")),
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = (
    *"token|PassWord|api_key|ſecret|=|: |'|AKIA|ABCDEF123456|abcdef0123456789|hunter2".split(
        "|"
    ),
    *"a@b.cc|@|.|_x|-|+|+1 (555) 010-0199|10.0.0.|255|256|007|4111 1111 1111 1111".split(
        "|"
    ),
    *(" ", " ", "\n", "😀", "é"),
)


def brute_force_scan(text, kinds):
    matches = [
        (match.start(), kind_idx, f"{kind}:{match.start()}:{match.end()}")
        for kind_idx, (kind, (pattern, is_valid)) in enumerate(kinds.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    counts = [
        sum(kind_idx == i for _, kind_idx, _ in matches) for i in range(len(kinds))
    ]
    serialized_spans = ",".join(span for *_, span in sorted(matches))
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.fixture(scope="module")
def tricky_dir(tmp_path_factory):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["token:secret:abcdefghij", "1 " * 20_000, "a@b" + ".c" * 20_000]
    texts.append("x@y.zz 1.2.3.4 é token=12345678 " * 700)
    rows = [(*row, None, None, None) for row in (*enumerate(texts), *edge_case_rows())]
    return store(tmp_path_factory.mktemp("tricky"), DOCUMENTS, rows)


@pytest.mark.parametrize("folder", ["data_dir", "tricky_dir"])
@pytest.mark.parametrize(
    "query, kinds",
    [(queries.secrets, SECRET_PATTERNS), (queries.personal_data, PII_PATTERNS)],
)
def test_core_detectors_match_reference_regexes(spark, request, folder, query, kinds):
    data_dir = request.getfixturevalue(folder)
    rows = read_stored_rows(data_dir, DOCUMENTS, "doc_id", "text")
    result_df = query(spark, data_dir)
    expected = [(doc_id, *brute_force_scan(text, kinds)) for doc_id, text in rows]
    assert_rows(result_df.drop("spans", "scores"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_pii_detection_uses_checksums_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.9)],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "SSN: 123-45-6789": [("ssn", 0.65)],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "(555) 010-0199 is my phone": [("local_phone", 0.65)],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "card 4111111111111111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.45)],
        "card" + " far" * 20 + " 4111111111111111": [("card", 0.8)],
        "a" * 200_000 + " @ " + "7" * 200_000: [],
    }
    rows = list(enumerate(cases))
    actual = in_order(find_personal_data(corpus(spark, rows)), rows)
    assert [[(s.kind, s.score) for s in row.personal_data] for row in actual] == [
        *cases.values()
    ]
    assert find_personal_data(corpus(spark, [])).collect() == []


def test_redact_merges_overlapping_spans(spark):
    rows = [(1, "😀 4111111111111111@b.cc, 1.2.3.4"), (2, "clean"), (3, None)]
    pii_df = find_personal_data(corpus(spark, rows))
    redacted_df = pii_df.select(redact(col("text"), col("personal_data"), "#"))
    assert_rows(redacted_df, [("😀 #, #",), ("clean",), (None,)])


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    def make_history(*versions):
        return local_table(spark, versions, "path string, revision int, text string")

    def scan_and_count_rules(history_df, rules=RULES):
        entries = update_ledger(history_df, str(tmp_path), rules).collect()
        return sorted(len(entry.rule_versions) for entry in entries)

    leak = "token=abcd1234"
    initial_df = make_history(("a", 1, leak), ("a", 2, "fixed"), ("copy", 1, leak))
    updated_df = initial_df.union(
        make_history(("moved", 3, leak), ("b", 3, "https://me:pw@host"))
    )
    stricter_rules = (replace(RULES[0], min_length=9), *RULES[1:])
    assert scan_and_count_rules(initial_df) == [len(RULES)] * 2
    assert scan_and_count_rules(initial_df) == []
    assert scan_and_count_rules(updated_df, stricter_rules) == [1, 1, len(RULES)]

    def get_findings(rules):
        secrets_df = find_secrets(updated_df, str(tmp_path), rules)
        return secrets_df.select("path", inline("secrets"))

    url_finding = ("b", "url_password", 8, 13)
    assert_rows(get_findings(stricter_rules), [url_finding])
    token_findings = [(path, "assign", 0, 14) for path in ("a", "copy", "moved")]
    assert_rows(get_findings(RULES), [url_finding, *token_findings])


@pytest.mark.parametrize("rows", [edge_case_rows(), []])
def test_secret_scan_preserves_edge_case_rows_and_columns(spark, tmp_path, rows):
    actual = in_order(find_secrets(corpus(spark, rows), str(tmp_path)), rows)
    assert all(row.secrets == [] for row in actual)
