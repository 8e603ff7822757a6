"""Tests that each pipeline stage drops exactly the intended rows. All insults are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from millrace.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from millrace.llm.tokenization import decode, load_vocabulary
from millrace.scratch import materialize
from tests.llm.corpora import corpus, edge_case_rows, generate_text
from tests.support import assert_rows, store


def clean(seed, count=60):
    return generate_text(seed, count, 10**6)


CLEAN_DOCS = [(n, clean(n)) for n in range(100, 260)]
TOXIC_DOCS = [(n, f"{clean(n)} you blockheaded nincompoop") for n in range(40)]
FOOTER = clean("footer", 9)
QUESTION = clean("question", 14)
LONG = clean("long text", 100)
EDGE_CASE_DOCS = [
    (50, f"{clean(50)}\n{FOOTER}"),
    (51, f"{FOOTER}\n{clean(51)}"),
    (52, f"{clean(50)}\n{FOOTER}"),
    (53, LONG),
    (54, "\n".join(LONG.split(" ", 50))),
    (55, f"{clean(55)} {QUESTION}"),
]


@pytest.fixture
def tables(tmp_path):
    store(tmp_path, BENCHMARK, [(1, QUESTION)])
    return store(
        tmp_path,
        LABELS,
        [(n, 1, int(n < 100)) for n, _ in TOXIC_DOCS[5:] + CLEAN_DOCS[20:]],
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tables):
    docs_df = corpus(
        spark, CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS + edge_case_rows()
    ).withColumns(
        {
            "n_chars": length("text"),
            "toxicity": lit("mine"),
            "contaminated": lit("mine"),
        }
    )
    input_dtypes, dropped = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, tables))
        assert docs_df.dtypes == input_dtypes
        dropped[name] = sorted(
            row.doc_id for row in input_df.join(docs_df, "at", "anti").collect()
        )
    assert dropped == {
        "toxicity": list(range(40)),
        "line_dedup": [52],
        "near_duplicates": [54, 9004],
        "decontamination": [55],
    }
    deduped_df = docs_df.filter("doc_id = 51").select(
        "text", "n_chars", "toxicity", "row"
    )
    assert_rows(deduped_df, [(clean(51), len(clean(51)), "mine", "row")])


@pytest.mark.parametrize(
    "rows, kept",
    [
        (
            CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS[3:],
            CLEAN_DOCS + EDGE_CASE_DOCS[3:4],
        ),
        ([], []),
    ],
)
def test_token_ids_decode_to_retained_documents(spark, tables, rows, kept):
    encoded_df = corpus_pipeline.run_pipeline(spark, store(tables, DOCUMENTS, rows))
    assert_rows(
        encoded_df.select("doc_id", decode("token_ids", load_vocabulary())), kept
    )
