"""Tests for line deduplication, checked against a brute-force comparison with all earlier lines."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from millrace.llm import line_dedup, queries
from millrace.llm.corpus import DOCUMENTS
from millrace.llm.line_dedup import remove_similar_lines
from millrace.scratch import Workspace
from tests.event_log import recording
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    in_order,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows


def brute_force(rows, percent):
    seen_by_size, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(line.lower().encode().split()):
                sizes = range(
                    len(words) * percent // 100, len(words) * 100 // percent + 1
                )
                candidates = (other for size in sizes for other in seen_by_size[size])
                overlaps = (
                    (len(words & other), len(words) + len(other))
                    for other in candidates
                )
                if any(
                    100 * overlap >= percent * (total - overlap)
                    for overlap, total in overlaps
                ):
                    removed.append(line_no)
                seen_by_size[len(words)].append(words)
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = text and deduped, removed
    return [results[row] for row in rows]


def run_line_dedup(spark, rows, **options):
    actual = in_order(remove_similar_lines(corpus(spark, rows), **options), rows)
    return [(row.text, row.removed_lines) for row in actual]


@pytest.mark.parametrize("percent, rarity_slots", [(80, 1 << 16), (50, 7), (100, 1000)])
def test_removed_lines_match_brute_force(spark, percent, rarity_slots):
    rng = random.Random(percent)
    lines = ["", " "] * 10 + ["the same footer"] * 40
    for cluster_id in range(150):
        length = rng.randrange(1, rng.choice((10, 40, 250)))
        line = generate_text(cluster_id, length, 600)
        for _ in range(60 if cluster_id == 0 else 4):
            lines.append(
                line := apply_random_edits(rng, line, rng.randrange(2 + length // 3))
            )
    rng.shuffle(lines)
    rows = [(500 - i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]
    rows += edge_case_rows()
    expected = brute_force(rows, percent)
    assert (
        run_line_dedup(spark, rows, percent=percent, rarity_slots=rarity_slots)
        == expected
    )
    assert 80 < sum(len(removed) for _, removed in expected) < 600


def test_removes_lines_similar_to_an_already_removed_line(spark):
    rows = [
        (2, "B c\td e f a g\r\n\nkept"),
        (1, "a b c d e\na b c d e f"),
        (None, "kept"),
    ]
    assert run_line_dedup(spark, rows) == [
        ("\nkept", [0]),
        ("a b c d e", [1]),
        ("", [0]),
    ]


def test_counting_and_ranking_reuse_tokenized_lines(spark, tmp_path):
    rows = [
        (1, "a b c d e\n\t\r"),
        (2, "A\tb c d e\na\vb c d e\na\fb c d e\n\t\r\na\rb c d e"),
    ]
    with recording(spark, tmp_path) as log:
        assert run_line_dedup(spark, rows) == [(rows[0][1], []), ("\t\r", [0, 1, 2, 4])]
    hash_slot_plans = [plan for plan in log.plans if "pmod(" in plan]
    assert hash_slot_plans and not any("split(" in plan for plan in hash_slot_plans)


def test_plan_has_one_scan_per_join_side_and_one_intersection_per_pair(spark, tmp_path):
    rows = [(1, "a b c d e f g h i"), (2, "b c d e f g h i  j j\nc d e f g h j k")]
    with recording(spark, tmp_path) as log:
        assert run_line_dedup(spark, rows) == [
            (rows[0][1], []),
            ("c d e f g h j k", [0]),
        ]
    join_plans = [plan for plan in log.plans if "bit_count(" in plan]
    assert {
        len(re.findall(r"Scan parquet \S*prefix#", plan)) for plan in join_plans
    } == {2}
    verify_plans = [plan for plan in log.plans if "array_intersect(" in plan]
    assert {
        len(re.findall(r"array_(intersect|union)\(", plan)) for plan in verify_plans
    } == {1}


def test_frequency_table_is_a_subquery_not_a_literal_or_column(spark, tmp_path):
    rows = [(1, "a b c d e"), (2, "a b c d e f\nkept")]
    with recording(spark, tmp_path) as log:
        assert run_line_dedup(spark, rows) == [(rows[0][1], []), ("kept", [0])]
    assert max(map(len, log.plans)) < 50_000
    rank_plans = [plan for plan in log.plans if "AS ranks#" in plan]
    assert rank_plans and all(
        re.search(r"lambdafunction\(.*Subquery", plan) for plan in rank_plans
    )


def test_hashes_skip_dictionary_encoding_and_session_conf_is_preserved(
    spark, monkeypatch
):
    original_store = Workspace.store
    columns = []
    original_conf = spark.conf.getAll

    def store_and_inspect(workspace, df):
        stored_df = original_store(workspace, df)
        for file in stored_df.inputFiles():
            for row_group in pq.read_metadata(file).to_dict()["row_groups"]:
                columns.extend(row_group["columns"])
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_inspect)
    assert run_line_dedup(spark, [(1, "\n".join(["a b c"] * 50))]) == [
        ("a b c", list(range(1, 50)))
    ]
    layouts = {
        (column["path_in_schema"], column["has_dictionary_page"]) for column in columns
    }
    assert {layout for layout in layouts if "hashes" in layout[0]} == {
        ("hashes.array", False)
    }
    assert spark.conf.getAll == original_conf


def test_plan_counts_words_directly_after_explode_and_builds_bitmaps_once(
    spark, tmp_path
):
    rows = [(1, "a b c d e"), (2, "a b c d e f\nkept")]
    with recording(spark, tmp_path) as log:
        assert run_line_dedup(spark, rows) == [(rows[0][1], []), ("kept", [0])]
    plans = "\n".join(log.plans)
    assert re.search(r"partial_count.*\n(Project.*\n)*Generate explode\(hashes#", plans)
    aggregate_inputs = re.findall(r"\baggregate\((\w+#\d+)", plans)
    assert len(aggregate_inputs) == len(set(aggregate_inputs)) == 4
    assert log.plans[-1].count("split(") == 1


def test_hash_at_range_boundary_flips_exactly_one_bitmap_bit(spark):
    bounds = [
        (quarter << 62) + step
        for quarter in range(-2, 2)
        for step in (0, 1, (1 << 62) - 1)
    ]
    hash_sets = [[], bounds, bounds[::2], *([h] for h in bounds)]
    lines_df = spark.createDataFrame(
        [(hashes,) for hashes in hash_sets], "hashes array<bigint>"
    )
    expected = [
        (
            hashes,
            *(sum(1 << h % 64 for h in hashes if h >> 62 == q) for q in range(-2, 2)),
        )
        for hashes in hash_sets
    ]
    actual = line_dedup._with_bitmaps(lines_df).collect()
    assert [
        (row.hashes, *(bits % 2**64 for bits in row[1:])) for row in actual
    ] == expected


def test_frequency_table_preserves_last_slot_of_page(spark):
    lines_df = spark.createDataFrame(
        [([5, 1023],)] * 4 + [([1024],)], "hashes array<bigint>"
    )
    levels = (
        spark.range(1)
        .select(line_dedup._build_frequency_table(lines_df, 2048))
        .first()[0]
    )
    assert (len(levels), levels[5], levels[1023], levels[1024]) == (2048, 6, 6, 0)


@pytest.mark.parametrize("percent", [80, 35])
def test_detects_minimum_overlap_for_each_line_length_in_either_order(spark, percent):
    rows = []
    for size in range(1, 70):
        min_overlap = -(-size * percent // 100)
        for sizes in (
            (size, min_overlap),
            (min_overlap, size),
            (size, min_overlap - 1),
        ):
            lines = (
                " ".join(f"w{len(rows)}_{i}" for i in range(count)) for count in sizes
            )
            rows.append((len(rows), "\n".join(lines)))
    actual = run_line_dedup(spark, rows, percent=percent)
    assert [removed for _, removed in actual] == [[1], [1], []] * 69


def test_empty_corpus_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_line_dedup_report_matches_brute_force_without_python_udfs(
    spark, data_dir, tmp_path
):
    with recording(spark, tmp_path) as log:
        actual = queries.deduplicated_lines(spark, data_dir).collect()
    rows = read_stored_rows(data_dir, DOCUMENTS, "doc_id", "text")
    expected = zip(rows, brute_force(rows, 80))
    assert_rows(
        actual,
        [(row[0], text, len(removed), removed) for row, (text, removed) in expected],
    )
    assert not any(
        marker in plan for plan in log.plans for marker in ("Python", "Arrow", "Pandas")
    )
