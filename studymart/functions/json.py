"""Strict JSON parsing using Spark's variant type.

A variant is parsed once and then cast field by field, so a type mismatch nulls only the affected field.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType, VariantType

from studymart.functions.unusual_json import simplify_json
from studymart.model.types import DOUBLE, BOOLEAN, TEXT, struct_type
from studymart.sources.executors import ship_library

# Spark's parser stops after the first value and ignores trailing content. To detect it, wrap the text in an
# object whose suffix the parser can only reach if the value is followed by nothing but whitespace.
_WRAPPER_PREFIX = '{"value":['
_WRAPPER_SUFFIX = '],"closed":true}'
_WRAPPER_SCHEMA = "struct<value: array<variant>, closed: boolean>"

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def parse_json(
    df: DataFrame, input_col: str, output_col: str, schema: DataType = VariantType()
) -> DataFrame:
    """Add ``output_col`` as a variant or struct of variants, null unless ``input_col`` holds exactly one JSON value.

    Spark's parser also rejects some valid JSON: duplicate keys, very long strings and very deep nesting. Only the
    rejected strings go to a Python UDF fallback, which nulls the invalid ones and rewrites the valid ones.
    """
    ship_library(df.sparkSession)
    rejected_json = F.when(F.isnull(output_col), F.col(input_col))
    fallback = F.from_json(
        F.arrow_udf(_simplify_json_batch, TEXT)(rejected_json),
        schema,
        _UNLIMITED_STRING_OPTIONS,
    )
    parsed_df = df.withColumn(output_col, _parse_natively(input_col).try_cast(schema))
    return parsed_df.withColumn(output_col, F.coalesce(output_col, fallback))


def to_intermediate_type(schema: DataType) -> DataType:
    """Return the type to cast a variant to before :func:`strict_cast`. Only a JSON string can be cast to binary."""
    if isinstance(schema, StructType):
        return struct_type(
            **{field.name: to_intermediate_type(field.dataType) for field in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(to_intermediate_type(schema.elementType))
    return BinaryType() if schema == TEXT else VariantType()


def strict_cast(value: Column, schema: DataType) -> Column:
    """Cast to ``schema``, nulling JSON type mismatches. A plain cast would coerce ``true`` to 1 and ``0.5`` to 0."""
    return _cast_scalars_strictly(value, schema).cast(schema)


def _cast_scalars_strictly(value: Column, schema: DataType) -> Column:
    if _is_string_or_string_array(schema):
        return value
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: _cast_scalars_strictly(element, schema.elementType)
        )
    if isinstance(schema, StructType):
        validated = value
        for field in schema:
            if not _is_string_or_string_array(field.dataType):
                validated = validated.withField(
                    field.name,
                    _cast_scalars_strictly(value[field.name], field.dataType),
                )
        return validated
    json_text = F.to_json(value)
    if schema == BOOLEAN:
        return F.when(json_text.isin("true", "false"), json_text == "true")
    if schema == DOUBLE:
        return json_text.try_cast(DOUBLE)
    return F.when(json_text.try_cast(DOUBLE) % 1 == 0, value.try_cast(schema))


def _is_string_or_string_array(schema: DataType) -> bool:
    if isinstance(schema, StructType):
        return all(_is_string_or_string_array(field.dataType) for field in schema)
    return (
        _is_string_or_string_array(schema.elementType)
        if isinstance(schema, ArrayType)
        else schema == TEXT
    )


def _parse_natively(input_col: str) -> Column:
    wrapped = F.try_parse_json(
        F.concat(F.lit(_WRAPPER_PREFIX), input_col, F.lit(_WRAPPER_SUFFIX))
    ).try_cast(_WRAPPER_SCHEMA)

    def unwrap(parsed: Column) -> Column:
        return F.when(
            parsed["closed"] & (F.array_size(parsed["value"]) == 1), parsed["value"][0]
        )

    # Bind the parsed value to a lambda variable via a single-element array, so the text is parsed only once.
    return F.transform(F.array(wrapped), unwrap)[0]


def _simplify_json_batch(texts: pa.Array) -> pa.Array:
    return pa.array([simplify_json(text.as_py()) for text in texts], pa.string())
