"""Strict JSON parsing, so that malformed replies are never treated as valid."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, from_json, get, lit, sha2, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_parse_ddl = cache(DataType.fromDDL)


def _replace_strings_with_variants(schema: DataType) -> DataType:
    """Replace string types with variants, since `from_json` would coerce any value to a string."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(f.name, _replace_strings_with_variants(f.dataType))
                for f in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_replace_strings_with_variants(schema.elementType))
    return VariantType() if isinstance(schema, StringType) else schema


def _build_string_type_checks(path: str, schema: DataType) -> list[str]:
    """Build SQL predicates checking that string fields parsed as variants are strings or null."""
    if isinstance(schema, StructType):
        return [
            check
            for f in schema
            for check in _build_string_type_checks(f"{path}.{f.name}", f.dataType)
        ]
    if isinstance(schema, ArrayType):
        checks = _build_string_type_checks("element", schema.elementType)
        return [f"forall({path}, element -> {check}) IS NOT FALSE" for check in checks]
    is_string_or_null = (
        f"coalesce(schema_of_variant({path}), 'VOID') IN ('STRING', 'VOID')"
    )
    return [is_string_or_null] if isinstance(schema, StringType) else []


def parse_json_envelope(text: Column, schema: str) -> Column:
    """Parse `text` using the DDL string `schema`. Read the result with `extract_valid_object`.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel. The text cannot contain its own hash, so
    the sentinel is the second element only if the text is exactly one JSON value.
    """
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    is_single_value = (
        get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel
    )
    value_schema = _replace_strings_with_variants(_parse_ddl(schema))
    envelope_schema = StructType().add("value", value_schema).add("corrupt", "string")
    envelope = concat(lit('{"value":'), text, lit("}"))
    return when(
        is_single_value, from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    )


def extract_valid_object(envelope_col: str, schema: str) -> Column:
    """Return the object in `envelope_col` if it parsed as one object of `schema`, else null."""
    value_path = f"{envelope_col}.value"
    checks = [
        f"{envelope_col}.corrupt IS NULL",
        *_build_string_type_checks(value_path, _parse_ddl(schema)),
    ]
    return when(expr(" AND ".join(checks)), col(value_path).cast(schema))
