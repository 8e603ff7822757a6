"""Remove lines that are near-duplicates of an earlier line in the corpus.

This is an exact set-similarity join in DataFrame operations (PPJoin; Xiao et al., 2008). The words
of each line are ordered by ascending frequency. Two similar lines must then share a word in their
*prefixes*, so only the prefixes are joined. The join also applies length, positional and bitmap
filters. The remaining candidate pairs are verified against the actual words.

One earlier match is enough to remove a line. Identical sets are therefore deduplicated by grouping,
and lines in a large bucket (prefixes sharing two words) are first compared with two bucket leaders.
Only unresolved lines probe the index, which avoids all-pairs comparisons within large clusters.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.corpus import KEY, annotate, select_keyed_texts
from millrace.llm.spans import let
from millrace.operators.partitioning import prepare_lookup_table
from millrace.scratch import Workspace
from millrace.session import temporary_settings

FREQUENCY_SLOTS = 1 << 20

_LINE_KEY = [*KEY, "line_no"]
_NON_SPACE_WHITESPACE = "\t\v\f\r"
# These boundaries split the hash space into four ranges. Each set has one bitmap per range.
_HASH_RANGE_BOUNDARIES = (-1 << 62, 0, 1 << 62)
_BITMAP_COLUMNS = [
    f"bitmap_{quarter}" for quarter in range(len(_HASH_RANGE_BOUNDARIES) + 1)
]
_WORD_SET_KEY = ["word_digest", "rank_digest"]
_BROADCAST_BYTES = 16 << 20
_PAGE_SLOTS = 1 << 10
# At this bucket size or above, checking the leaders first is cheaper than comparing all pairs.
_MIN_BUCKET_SIZE = 8
# The join runs in sequential waves, each over a subset of the words, to limit disk usage.
_JOIN_WAVES = 2
# With one Parquet group per element, writing the hashes would cost more than computing them.
# Dictionary encoding, statistics and higher compression levels are of little benefit on hashes.
_HASH_PARQUET_CONF = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "-1",
}
_HASH_TABLE_CONF = {
    # Let AQE use a shuffled hash join, avoiding the sorts, if all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Fit more of a task's word counts in the fast level of the two-level aggregation hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
}


def _normalize_text(text_col: str) -> Column:
    """Lowercase the text and replace other ASCII whitespace within a line with spaces."""
    # Spark searches binary values faster than strings.
    text_bytes = col(text_col).cast("binary")
    needs_replace = reduce(
        or_,
        (contains(text_bytes, lit(char.encode())) for char in _NON_SPACE_WHITESPACE),
    )
    replaced = when(
        needs_replace, regexp_replace(text_col, f"[{_NON_SPACE_WHITESPACE}]", " ")
    )
    return lower(coalesce(replaced, text_col))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the key and the sorted, distinct word ``hashes`` of each non-empty line."""
    lines = texts.select(*KEY, posexplode(split("text", "\n")).alias("line_no", "text"))
    hashes = transform(split(_normalize_text("text"), " "), lambda word: xxhash64(word))
    hashes = array_remove(array_distinct(hashes), xxhash64(lit("")))
    return lines.filter("text != ''").select(
        *_LINE_KEY, sort_array(hashes).alias("hashes")
    )


def _build_frequency_table(lines: DataFrame, n_slots: int) -> Column:
    """Build a lookup array of log-scaled word frequencies (line counts), one byte per hash slot.

    Any fixed word order gives the same result, so the table size can be bounded. It is returned as
    a scalar subquery because Spark would print a literal into every plan description it retains.
    """

    def fill_slot_gap(entry: Column, index: Column) -> Column:
        slot = shiftright(entry, 7)
        prev_slot = shiftright(get("entries", index - 1), 7)
        n_covered = coalesce(slot - prev_slot, slot % _PAGE_SLOTS + 1).cast("int")
        return array_repeat((entry % 128).cast("tinyint"), n_covered)

    words = lines.select(explode("hashes").alias("word"))
    page_ends = lines.sparkSession.range(
        _PAGE_SLOTS - 1, n_slots + _PAGE_SLOTS - 1, _PAGE_SLOTS, 1
    )
    pages = (
        words.groupBy(pmod("word", lit(n_slots)).alias("slot"))
        .agg(least(floor(3 * log2(F.count("*"))), lit(127)).alias("grade"))
        # A union before the count would split the codegen stage and copy a row for every word.
        # The max grade sorts each page-end sentinel after a real last slot, preserving its value.
        .union(page_ends.withColumn("grade", lit(127)))
        .groupBy(expr(f"slot div {_PAGE_SLOTS}").alias("page"))
        .agg(
            sort_array(collect_list(col("slot") * 128 + col("grade"))).alias("entries")
        )
        .select("page", flatten(transform("entries", fill_slot_gap)).alias("grades"))
    )
    sorted_pages = sort_array(collect_list(struct("page", "grades")))
    return pages.agg(flatten(sorted_pages["grades"]).alias("grades")).scalar()


def _bitmap(hashes_col: str) -> Column:
    """XOR one bit per word, so Hamming distance is a lower bound on the symmetric difference."""
    # Higher-order functions are interpreted per element, so a lookup is faster than computing a bit.
    masks_csv = ",".join(str(1 << bit if bit < 63 else -1 << bit) for bit in range(64))
    # As one string, the masks are a single literal to the planner instead of dozens of expressions.
    bit_masks = split(lit(masks_csv), ",").cast("array<bigint>")

    def flip_bit(acc: Column, word_hash: Column) -> Column:
        return acc.bitwiseXOR(bit_masks[word_hash.bitwiseAND(63)])

    zero = lit(0).cast("bigint")
    # Referencing the column twice prevents inlining, so the hashes are still sliced in codegen.
    return when(
        F.size(hashes_col) > 0, aggregate(hashes_col, zero, flip_bit)
    ).otherwise(zero)


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Add one bitmap column per slice of the sorted hashes, so each word is processed once."""
    with_boundaries = sort_array(
        concat("hashes", array(*map(lit, _HASH_RANGE_BOUNDARIES)))
    )
    counts_below = (
        array_position("divided", bound) - i
        for i, bound in enumerate(_HASH_RANGE_BOUNDARIES, 1)
    )
    offsets = [lit(0), *(count.cast("int") for count in counts_below), F.size("hashes")]
    slices = (
        F.slice("hashes", start + 1, stop - start) for start, stop in pairwise(offsets)
    )
    return (
        lines.withColumn("divided", with_boundaries)
        .withColumns(dict(zip(_BITMAP_COLUMNS, slices)))
        .select(
            *lines.columns, *(_bitmap(name).alias(name) for name in _BITMAP_COLUMNS)
        )
    )


def _sketch_lines(lines: DataFrame, percent: int, n_slots: int) -> DataFrame:
    """Return each line's key (``place``) and its word set's size, digests, prefix and bitmaps."""
    # Round down to a power of two so that slot lookup can use a bit mask instead of a division.
    n_slots = 1 << (n_slots.bit_length() - 1)

    def frequency_rank(word_hash: Column) -> Column:
        log_freq = col("grades")[word_hash.bitwiseAND(n_slots - 1)]
        sort_key = shiftleft(log_freq.cast("bigint"), 56).bitwiseOR(
            shiftrightunsigned(word_hash, 8)
        )
        # Arrays with non-nullable elements sort much faster.
        return coalesce(sort_key, lit(0))

    size = F.size("hashes")
    prefix_size = floor(size.cast("bigint") * (100 - percent) / 100).cast("int") + 1
    return (
        lines.filter(size > 0)
        # Lambdas cannot reference subqueries. Used once, this column is inlined, not materialized.
        .withColumn("grades", _build_frequency_table(lines, n_slots))
        .withColumn("ranks", sort_array(transform("hashes", frequency_rank)))
        .select(
            struct(*_LINE_KEY).alias("place"),
            size.alias("size"),
            *(
                xxhash64(source).alias(name)
                for name, source in zip(_WORD_SET_KEY, ("hashes", "ranks"))
            ),
            F.slice("ranks", 1, prefix_size).alias("prefix"),
            *_BITMAP_COLUMNS,
        )
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per word set with an ID (``line``), first ``place`` and count (``copies``)."""
    shared_cols = (
        any_value(name).alias(name) for name in ("size", "prefix", *_BITMAP_COLUMNS)
    )
    first_place = F.min("place").alias("place")
    sets = sketches.groupBy(*_WORD_SET_KEY).agg(
        first_place, F.count("*").alias("copies"), *shared_cols
    )
    return sets.withColumn("line", monotonically_increasing_id())


def _find_likely_pairs(sets: DataFrame) -> DataFrame:
    """Pair each line with the earliest and the most duplicated line of each bucket it matches.

    Buckets are keyed on two adjacent prefix words: the last pair, or every pair for frequent sets.
    """
    prefix_size = F.size("prefix")

    def explode_bigrams(first_end: Column) -> DataFrame:
        ends = sets.filter(prefix_size > 1).withColumn(
            "end", explode(sequence(first_end, prefix_size))
        )
        return ends.withColumn(
            "words", expr("xxhash64(prefix[end - 2], prefix[end - 1])")
        )

    leaders = expr(
        "array(min_by(line, place.doc_rank), max_by(line, copies)) AS leaders"
    )
    buckets = (
        explode_bigrams(
            when(col("copies") >= _MIN_BUCKET_SIZE, 2).otherwise(prefix_size)
        )
        .groupBy("words")
        .agg(leaders, F.sum("copies").alias("lines"))
        .filter(col("lines") >= _MIN_BUCKET_SIZE)
    )
    members = explode_bigrams(lit(2)).join(
        prepare_lookup_table(buckets, _BROADCAST_BYTES), "words"
    )
    pairs = members.selectExpr(
        "line", "explode(array_except(leaders, array(line))) AS other"
    )
    return pairs.distinct()


def _find_candidate_pairs(sets: DataFrame, percent: int, wave: int) -> DataFrame:
    """Find unresolved pairs that pass the prefix, length, positional and bitmap filters.

    If both lines are unresolved, the larger one probes, so the smaller can index a shorter prefix.
    Words are indexed under every size band they could match, so the join key prunes most mismatches.
    """

    def build_postings(df: DataFrame, prefix: Column | str = "prefix") -> DataFrame:
        words = posexplode(prefix).alias("at", "word")
        # Non-nullable columns avoid a null check for every pair.
        non_null_cols = (
            coalesce(name, lit(0)).alias(name)
            for name in ("line", "size", *_BITMAP_COLUMNS)
        )
        postings = df.select(*non_null_cols, "settled", words)
        return postings.filter(col("word") % _JOIN_WAVES == wave)

    def size_band(size: Column) -> Column:
        return floor(2 * log2(size + 1))

    def with_join_key(postings: DataFrame, bands: Column) -> DataFrame:
        return postings.withColumn("band", bands).withColumn("key", expr("word ^ band"))

    def both_sides(column: str) -> list[Column]:
        return [col(f"{side}.{column}").cast("bigint") for side in ("probe", "index")]

    short_prefix = expr(
        f"slice(prefix, 1, int(size * {100 - percent}L div {100 + percent}) + 1)"
    )
    index = build_postings(
        sets, when(col("settled"), col("prefix")).otherwise(short_prefix)
    )
    min_size = expr(f"if(settled, size * {percent}L div 100, size)")
    max_size = expr(f"(size * 100L - at * {100 + percent}L) div {percent}")
    index = with_join_key(
        index, explode(sequence(size_band(min_size), size_band(max_size)))
    )
    probes = with_join_key(
        build_postings(sets.filter("NOT settled")), size_band(col("size"))
    )

    sizes = both_sides("size")
    line_ids = both_sides("line")
    index_is_smaller = (sizes[1] < sizes[0]) | (sizes[1] == sizes[0]) & (
        line_ids[1] < line_ids[0]
    )
    max_overlap = least(
        *(size - position for size, position in zip(sizes, both_sides("at")))
    )
    min_distance = sum(
        bit_count(a.bitwiseXOR(b)) for a, b in map(both_sides, _BITMAP_COLUMNS)
    )
    return (
        probes.alias("probe")
        .join(index.alias("index"), "key")
        .filter(min_distance * (100 + percent) <= sum(sizes) * (100 - percent))
        .filter(index_is_smaller | col("index.settled"))
        .filter(100 * least(*sizes) >= percent * greatest(*sizes))
        .filter(max_overlap * (100 + percent) >= sum(sizes) * percent)
        .select(*line_ids)
        .toDF("line", "other")
        .distinct()
    )


def _verify_pairs(
    workspace: Workspace,
    pairs: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    percent: int,
) -> DataFrame:
    """Return the later line (``place``, ``line``) of each pair that meets the Jaccard threshold."""
    candidate_ids = pairs.select("line").union(pairs.select("other")).distinct()
    by_document = (
        sets.join(candidate_ids, "line", "semi")
        .groupBy(*(col(f"place.{name}").alias(name) for name in KEY))
        .agg(collect_list(struct("line", "place.line_no")).alias("wanted"))
    )

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("text", lines[line["line_no"]])
        )

    def tokenize(text_col: str) -> Column:
        return array_remove(split(text_col, " "), "")

    line_texts = workspace.store(
        texts.join(prepare_lookup_table(by_document, _BROADCAST_BYTES), list(KEY))
        .select(*KEY, inline(let(split("text", "\n"), attach_text)))
        .select(
            "line",
            struct(*_LINE_KEY).alias("place"),
            _normalize_text("text").alias("text"),
        )
        .distinct()
        .withColumn("size", F.size(array_distinct(tokenize("text"))).cast("bigint"))
    )
    sides = ("line", "other")
    for side in sides:
        pairs = pairs.join(
            line_texts.toDF(side, f"{side}_place", f"{side}_text", f"{side}_size"), side
        )
    overlap = F.size(array_intersect(*(tokenize(f"{side}_text") for side in sides)))
    total_size = col("line_size") + col("other_size")
    is_similar = overlap.cast("bigint") * (100 + percent) >= total_size * percent
    later = greatest(
        *(expr(f"({side}_place AS place, {side} AS line)") for side in sides)
    )
    matches = pairs.filter(is_similar).select(later.alias("later"))
    return workspace.store(matches.select("later.*").distinct())


def _find_duplicate_lines(
    workspace: Workspace, texts: DataFrame, percent: int, n_slots: int
) -> DataFrame:
    """Return the document key and line number of each line to remove."""
    lines = workspace.store(_with_bitmaps(_hash_lines(texts)))
    sketches = workspace.store(_sketch_lines(lines, percent, n_slots))
    workspace.discard(lines)
    sets = workspace.store(_deduplicate_sets(sketches))
    first_seen = sets.filter("copies > 1").select(
        *_WORD_SET_KEY, col("place").alias("first")
    )
    exact_dups = workspace.store(
        sketches.join(first_seen, _WORD_SET_KEY).filter("first < place").select("place")
    )
    workspace.discard(sketches)

    bucket_dups = _verify_pairs(
        workspace, workspace.store(_find_likely_pairs(sets)), sets, texts, percent
    )
    removed_ids = prepare_lookup_table(
        bucket_dups.select(col("line").alias("gone")), _BROADCAST_BYTES
    )
    flagged = sets.join(removed_ids, col("line") == col("gone"), "left")
    flagged = flagged.withColumn("settled", col("gone").isNotNull())
    wave_pairs = [
        workspace.store(_find_candidate_pairs(flagged, percent, wave))
        for wave in range(_JOIN_WAVES)
    ]
    other_dups = _verify_pairs(
        workspace, reduce(DataFrame.union, wave_pairs).distinct(), sets, texts, percent
    )
    return reduce(
        DataFrame.union,
        (df.select("place.*") for df in (exact_dups, bucket_dups, other_dups)),
    )


def _build_removal_columns(found: Column) -> dict[str, Column]:
    def drop_duplicate_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), found["line_nos"]
        )
        return transform(retained_line_nos, lambda line_no: lines[line_no])

    deduped_text = array_join(let(split("text", "\n"), drop_duplicate_lines), "\n")
    return {
        "text": when(found.isNull(), col("text")).otherwise(deduped_text),
        "removed_lines": sort_array(coalesce(found["line_nos"], array())),
    }


def remove_similar_lines(
    docs: DataFrame, percent: int = 80, rarity_slots: int = FREQUENCY_SLOTS
) -> DataFrame:
    """Remove lines from ``text`` that are at least ``percent`` similar to an earlier line.

    Uses Jaccard similarity of word sets. Lines are split on line feeds; words are lowercased and
    split on ASCII whitespace. Lines are ordered by ``doc_id``, then line number, and a removed line
    still counts as an earlier match. Different texts with the same ID are ordered by a hash. Adds
    ``removed_lines``, the zero-based numbers of the removed lines. Lines without words are always
    kept, null text stays null, nothing is truncated, and rows with the same ID and text count as
    one document. ``rarity_slots`` sizes the word frequency table and does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    spark = docs.sparkSession
    with Workspace(spark) as workspace, temporary_settings(
        spark, _HASH_PARQUET_CONF | _HASH_TABLE_CONF
    ):
        duplicates = _find_duplicate_lines(
            workspace, select_keyed_texts(docs), percent, rarity_slots
        )
        results = workspace.keep(
            duplicates.groupBy(*KEY).agg(collect_set("line_no").alias("line_nos"))
        )
    return annotate(docs, results.hint("shuffle_hash"), _build_removal_columns)
