"""Strict parsing of JSON string columns, without precision loss or document size limits.

Most documents are parsed in the JVM as variants. That parser limits the size of documents,
strings, keys and numbers, and it rounds some numbers. Documents that it rejects or might round
fall back, in Arrow batches, to ``strict_json``, whose result is authoritative.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    lit,
    octet_length,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from millrace.functions import strict_json
from millrace.functions.json_values import JSON_VALUE
from millrace.functions.sql_text import identifier
from millrace.functions.strict_json import Shape
from millrace.operators.columns import compute_once

# Matches every number with an exponent or too many digits for a decimal. May give false positives.
_ROUNDED_NUMBER = r"[\[:,\s]-?[0-9](?:[0-9.]{37}|[0-9.]*+[eE])"
# Half the variant size limit. Larger documents would waste memory on a parse likely to fail.
_MAX_JVM_PARSE_BYTES = 64 * 1024 * 1024

Test = Callable[[Column], Column]


def _shape(data_type: DataType) -> Shape:
    if data_type.simpleString() == JSON_VALUE:
        return "value", None
    if isinstance(data_type, ArrayType):
        return "array", _shape(data_type.elementType)
    if isinstance(data_type, MapType):
        return "map", _shape(data_type.valueType)
    if isinstance(data_type, StructType):
        return "struct", {field.name: _shape(field.dataType) for field in data_type}
    return "text", None


def _type(shape: Shape, value_type: DataType) -> DataType:
    kind, inner = shape
    if kind == "struct":
        struct_type = StructType()
        for name, field_shape in inner.items():
            struct_type.add(name, _type(field_shape, value_type))
        return struct_type
    if kind == "array":
        return ArrayType(_type(inner, value_type))
    if kind == "map":
        return MapType(StringType(), _type(inner, value_type))
    return value_type if kind == "value" else StringType()


def _ddl(shape: Shape) -> str:
    kind, inner = shape
    if kind == "struct":
        return f"struct<{', '.join(f'{identifier(n)}: {_ddl(s)}' for n, s in inner.items())}>"
    templates = {
        "array": "array<{}>",
        "map": "map<string, {}>",
        "value": "variant",
        "text": "string",
    }
    return templates[kind].format(inner and _ddl(inner))


def _without_variants(parsed: Column, shape: Shape) -> Column:
    kind, inner = shape
    if _type(shape, VariantType()) == _type(shape, StringType()):
        return parsed
    if kind == "array":
        return transform(parsed, lambda element: _without_variants(element, inner))
    if kind == "map":
        return transform_values(
            parsed, lambda _, value: _without_variants(value, inner)
        )
    if kind == "struct":
        fields = {
            name: _without_variants(parsed[name], field)
            for name, field in inner.items()
        }
    else:
        # Only strings can be cast to binary, and trying that is much cheaper than a type lookup.
        text, raw = (
            try_variant_get(parsed, "$", target) for target in ("string", "binary")
        )
        fields = {"text": text, "quoted": raw.isNotNull()}
    return when(
        parsed.isNotNull(), struct(*(col.alias(name) for name, col in fields.items()))
    )


def _parse_in_jvm(
    text: Column, shape: Shape, needs_key_order: Test | None = None
) -> Column:
    """Return a struct with the parsed ``value``, or null if the text needs the fallback parser.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by its own hash, which is the second element only if there is none.
    """
    checksum = xxhash64(text)
    wrapped_text = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))

    def unwrap(envelope: Column) -> Column:
        is_accepted = try_variant_get(envelope, "$[1]", "bigint") == checksum
        if needs_key_order:
            is_accepted &= ~needs_key_order(
                variant_get(envelope, "$[0]", "variant")
            ).eqNullSafe(True)
        value = array(try_variant_get(envelope, "$[0]", _ddl(shape)))
        structs = transform(
            value, lambda v: struct(_without_variants(v, shape).alias("value"))
        )
        return when(is_accepted, structs[0])

    is_jvm_safe = (octet_length(text) <= _MAX_JVM_PARSE_BYTES) & ~wrapped_text.rlike(
        _ROUNDED_NUMBER
    )
    return transform(array(when(is_jvm_safe, try_parse_json(wrapped_text))), unwrap)[0]


def _parse_in_python(text_lists: Column, shape: Shape) -> Column:
    parsed_type = StructType().add("value", _type(shape, DataType.fromDDL(JSON_VALUE)))
    arrow_type = to_arrow_type(parsed_type)
    parse = strict_json.parse

    @arrow_udf(ArrayType(parsed_type))
    def parse_strictly(lists: pa.Array) -> pa.Array:
        values = [
            text and parse(text, shape) for text in pc.list_flatten(lists).to_pylist()
        ]
        sizes = pc.list_value_length(lists).fill_null(0)
        offsets = pa.concat_arrays(
            [pa.array([0], sizes.type), pc.cumulative_sum(sizes)]
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(values, arrow_type), mask=lists.is_null()
        )

    return parse_strictly(text_lists)


def _text_for_fallback(text: Column, parsed: Column) -> Column:
    return when(parsed.isNull() & (btrim(text, lit(" \t\r\n")) != ""), text)


def parse_json_each(
    df: DataFrame, texts: Column, data_type: str, into: str
) -> DataFrame:
    """Parse each element of ``texts`` as in ``parse_json``, adding the array column ``into``."""
    shape = _shape(DataType.fromDDL(data_type))
    jvm_df = compute_once(
        df, "_quick", transform(texts, lambda text: _parse_in_jvm(text, shape))
    )
    fallback = _parse_in_python(zip_with(texts, "_quick", _text_for_fallback), shape)
    values = zip_with(
        fallback, "_quick", lambda a, b: coalesce(a, b)["value"].try_cast(data_type)
    )
    return jvm_df.withColumn(into, values).drop("_quick")


def parse_json(
    df: DataFrame,
    text: str,
    data_type: str,
    into: str,
    needs_key_order: Test | None = None,
) -> DataFrame:
    """Parse the column ``text`` as exactly one strict JSON value.

    Adds ``well_formed`` and the column ``into``, which holds the value as ``data_type``. Malformed
    text yields null, as does any nested value that doesn't match its type. String fields accept any
    value, formatted as by ``as_text``. Duplicate keys keep their last value. Keys are sorted,
    unless the predicate ``needs_key_order`` is true for the document (passed as a variant), in
    which case their source order is preserved.
    """
    source = F.col(identifier(text))
    shape = _shape(DataType.fromDDL(data_type))
    jvm_df = compute_once(df, "_quick", _parse_in_jvm(source, shape, needs_key_order))
    fallback = _parse_in_python(
        array(_text_for_fallback(source, F.col("_quick"))), shape
    )
    parsed = coalesce(F.col("_exact")[0], "_quick")
    columns = {
        "well_formed": parsed.isNotNull(),
        into: parsed["value"].try_cast(data_type),
    }
    return (
        jvm_df.withColumn("_exact", fallback)
        .withColumns(columns)
        .drop("_quick", "_exact")
    )
