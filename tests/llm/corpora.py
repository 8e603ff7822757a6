"""Small synthetic corpora and edge-case rows for testing the corpus operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that operators use internally and that may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "doc_rank",
    "doc_tag",
    "found",
    "row",
    "size",
    "start",
    "line",
    "blob",
    "a.b",
)


def words(rng, count, vocabulary=400):
    """Generate synthetic words with a skewed frequency distribution."""
    raw_words = (f"w{int(vocabulary * rng.random() ** 2.5)}é" for _ in range(count))
    return [word[: rng.choice((4, 9))] for word in raw_words]


def generate_text(seed, count, vocabulary=400):
    return " ".join(words(random.Random(seed), count, vocabulary))


def apply_random_edits(rng, text, n_edits):
    """Return the text with words randomly replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
        tokens = tokens or ["x"]
    return " ".join(tokens)


def edge_case_rows():
    """Return null and duplicate IDs, duplicate rows, and null, blank, non-ASCII and long texts."""
    duplicate_text = generate_text("twice", 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (None, None),
        (None, generate_text("no id", 90)),
        (None, generate_text("no id either", 30)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, generate_text("one id", 40)),
        (9005, generate_text("two texts", 40)),
        (-7, "Ünï 😀 CODE text\x00 with\x1fodd ▁signs too"),
        (9006, generate_text("long", 30_000, vocabulary=10**6)),
        (9007, "z" * 3000),
    ]


def corpus(spark, rows, num_partitions=3):
    """Build a DataFrame of ``(doc_id, text)`` rows, a row index ``at`` and conflicting columns."""
    columns = {
        "at": pa.array(range(len(rows)), pa.int64()),
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions, "at")


def in_order(result_df, rows):
    """Collect a result in input order, asserting that IDs and conflicting columns are preserved."""
    actual = sorted(result_df.collect(), key=lambda row: row["at"])
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
    return actual


def read_stored_rows(data_dir, table, *columns):
    """Read the given columns of a Parquet table as a list of row tuples."""
    arrow_table = pq.read_table(table.path(data_dir), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
