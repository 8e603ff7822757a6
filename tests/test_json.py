"""Tests for strict, lossless JSON parsing. Malformed and oversized documents are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions import json_values, strict_json
from millrace.functions.json_values import JSON_VALUE
from millrace.operators.json_parsing import parse_json
from millrace.session import temporary_settings
from millrace.sources.tables import local_table

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_strict_json(text):
    """Return ``[value]`` if the text is exactly one strict JSON value, otherwise ``[]``."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [
            json.loads(
                text,
                parse_constant=reject_constant,
                parse_float=Decimal,
                parse_int=Decimal,
            )
        ]
    except (ValueError, ArithmeticError):
        return []


def get_parsed_value(parsed):
    return (
        parsed["text"]
        if parsed["quoted"]
        else parse_strict_json(parsed["text"] or "null")[0]
    )


def parse(spark, documents, data_type=JSON_VALUE):
    df = local_table(spark, [(text,) for text in documents], "text string")
    return parse_json(df, "text", data_type, into="value")


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
def test_parse_json_matches_python_regardless_of_duplicate_key_config(
    spark, repeated_keys
):
    valid = [
        '{"a": [1, -2.5, "x\\n\\u00e9"], "a": {"b": null}}',
        '[true, {"k": ""}, 10]',
        " 7 ",
    ]
    invalid = [
        "",
        " ",
        "NaN",
        "[Infinity]",
        "{'a': 1}",
        "[1,]",
        "01",
        "+1",
        ".5",
        "1 2",
        "1,2",
    ]
    invalid += ['"a\tb"', "[1] // note", "1]", "1,0]", '1],"found":[2', "\ufeff1"]
    rng, corrupted = random.Random(2), []
    for document in valid * 200:
        pos = rng.randrange(len(document))
        corrupted.append(
            document[:pos] + rng.choice('[]{},:" 0\\') + document[pos + 1 :]
        )
    with temporary_settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: repeated_keys}):
        rows = parse(spark, valid + invalid + corrupted).collect()
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == repeated_keys
    for text, well_formed, value in rows:
        assert ([get_parsed_value(value)] if well_formed else []) == parse_strict_json(
            text
        ), text


@given(
    st.lists(
        st.sampled_from([*"[]{},: ", '"k"', '"k":', "1", "-0.5e1", "null"]), max_size=9
    )
)
@settings(max_examples=1500, deadline=None)
def test_strict_parser_accepts_same_input_as_python_for_any_schema(tokens):
    text = "".join(tokens)
    value_schema = ("value", None)
    parsed = strict_json.parse(text, value_schema)
    assert ([get_parsed_value(parsed["value"])] if parsed else []) == parse_strict_json(
        text
    )
    for schema in (
        ("array", ("map", value_schema)),
        ("struct", {"k": ("array", value_schema)}),
        ("struct", {}),
    ):
        assert bool(strict_json.parse(text, schema)) == bool(parsed)


def test_values_serialize_to_text_without_precision_loss(spark):
    documents = [
        "1.50",
        "1e3",
        "true",
        '{"b": [1, null], "a": "é"}',
        "1" * 30,
        "1234567" * 6,
    ]
    documents += [
        "1e-999",
        "1e999",
        "[0, -1.25E+400]",
        "0." + "0" * 38 + "1",
        "9" * 1001,
    ]
    for text, _, value in parse(spark, documents).collect():
        assert parse_strict_json(value.text) == parse_strict_json(text) != []


def test_parses_long_strings_long_keys_and_deep_nesting(spark):
    members = ['"k": "' + "s" * 20_000_001 + '"', '"' + "k" * 50_001 + '": 1']
    members.append('"k": ' + "[" * 30_000 + "]" * 30_000)
    parsed_df = parse(
        spark, ["{" + member + "}" for member in members], "map<string, string>"
    )
    lengths_df = parsed_df.selectExpr("explode(value)").selectExpr(
        "length(key)", "length(value)"
    )
    assert lengths_df.collect() == [(1, 20_000_001), (50_001, 1), (1, 60_000)]


def test_typical_documents_skip_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(
        strict_json, "parse", lambda text, schema: {"value": "from Python"}
    )
    rows = parse(
        spark, ['{"id": "3e5", "n": 1.5, "n": 2}', "", None, "1e5"], "string"
    ).collect()
    assert [row.value for row in rows] == [
        '{"id":"3e5","n":2}',
        None,
        None,
        "from Python",
    ]


@pytest.mark.parametrize(
    ("expression", "data_type", "filled"),
    [
        (
            json_values.string_or_null,
            JSON_VALUE,
            {'"1"': "1", '""': "", '"[1]"': "[1]"},
        ),
        (json_values.number_or_null, JSON_VALUE, {"1": 1.0, "-2.5e1": -25.0}),
        (
            json_values.numbers_or_null,
            f"array<{JSON_VALUE}>",
            {"[1, 1e-9]": [1.0, 1e-9]},
        ),
    ],
)
def test_typed_extractors_do_not_coerce_json_types(
    spark, expression, data_type, filled
):
    documents = [
        '"1"',
        '""',
        '"[1]"',
        "1",
        "-2.5e1",
        "1e999",
        "true",
        "null",
        "{}",
        "[]",
    ]
    documents += ["[1, 1e-9]", '[1, "2"]', "[1e999]", "[null]", "[[1]]"]
    actual_df = parse(spark, documents, data_type).select("text", expression("value"))
    assert dict(actual_df.collect()) == dict.fromkeys(documents) | filled
