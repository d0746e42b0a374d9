"""Stricter JSON parsing and serialisation than plain ``from_json`` and ``to_json``.

``from_json`` ignores trailing content after the first object, accepts the string ``"NaN"`` as a
number, and keeps an earlier value when a duplicate key's last value has the wrong type. These
expressions handle those cases. They are built as SQL strings because they repeat a pattern for
every field in a schema.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.schema import Schema, to_ddl

# Metadata columns that ``parse_object`` adds to the schema. The first is parsed from the JSON
# text, so its name is randomised to prevent senders from spoofing it.
IS_OBJECT_COLUMN = f"_is_object_{secrets.token_hex(8)}"
CORRUPT_RECORD_COLUMN = "_mistyped"

_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}')"

# Replaces the input's final brace. The parser only reaches it if that brace closes the object.
_OBJECT_MARKER_SUFFIX = f""" ',"{IS_OBJECT_COLUMN}":true}}' """

# JSON types compatible with each column type, as regexes over the output of ``schema_of_variant``.
_COMPATIBLE_TYPE_PATTERNS = {
    "int": "^BIGINT$",
    "bigint": "^BIGINT$",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN$",
    "array<int>": "^ARRAY<(BIGINT|VOID)>$",
    "array<variant>": "^ARRAY",
}


def parse_object(data: str, schema: Schema) -> Column:
    """Parse the JSON object in ``data``, an SQL expression for UTF-8 bytes, into columns.

    Missing, null and mistyped fields are null. ``IS_OBJECT_COLUMN`` is true if the input is exactly
    one JSON object and null otherwise. ``CORRUPT_RECORD_COLUMN`` is a comma-separated list of the
    mistyped fields.

    Valid input is parsed once. Only input that fails the fast path or yields a non-finite number
    is reparsed field by field. The result is a generator expression, which also prevents the
    optimizer from duplicating the parse in every downstream filter.
    """
    fallback_conditions = [
        f"quick.{IS_OBJECT_COLUMN} IS NULL",
        f"quick.{CORRUPT_RECORD_COLUMN} IS NOT NULL",
    ]
    fallback_conditions += [
        f"isnan(quick.{name} * 0)"
        for name, dtype in schema.items()
        if dtype == "double"
    ]
    return F.expr(
        f"inline(transform(array({_parse_fast_path(data, schema)}), quick -> "
        f"if({' OR '.join(fallback_conditions)}, {_parse_via_variants(data, schema)}, quick)))"
    )


def extract_object_keys(data: str) -> Column:
    """Return a JSON object's distinct keys. Avoids ``json_object_keys``, which rejects NaN."""
    return F.expr(f"array_distinct(map_keys({_parse_as_map(data)}))")


def variants_to_json(variants: Column) -> Column:
    """Serialise each variant in an array to JSON that round-trips with the same type.

    Plain ``to_json`` would quote NaN and write 5.0 as 5.
    """

    def preserve_type(variant: Column, text: Column) -> Column:
        is_decimal_or_double = F.schema_of_variant(variant).startswith("D")
        is_quoted_non_finite = text.isin('"NaN"', '"Infinity"', '"-Infinity"')
        # Longer digit strings are integers too large for a bigint, so they get no decimal point.
        is_integer_literal = text.rlike(r"^-?\d{1,18}$")
        return (
            F.when(is_quoted_non_finite & is_decimal_or_double, variant.cast("string"))
            .when(
                is_integer_literal & is_decimal_or_double, F.concat(text, F.lit(".0"))
            )
            .otherwise(F.coalesce(text, F.lit("null")))
        )

    return F.zip_with(
        variants,
        F.transform(variants, lambda variant: F.to_json(variant)),
        preserve_type,
    )


def _parse_as_map(data: str) -> str:
    return f"from_json(try_validate_utf8(string({data})), 'map<string,string>', {_JSON_OPTIONS})"


def _from_json(marked_text: str, schema: Schema) -> str:
    ddl = to_ddl(
        {**schema, IS_OBJECT_COLUMN: "boolean", CORRUPT_RECORD_COLUMN: "string"}
    )
    return f"from_json({marked_text}, '{ddl}', {_JSON_OPTIONS})"


def _parse_fast_path(data: str, schema: Schema) -> str:
    """Parse directly into the schema's types if the last byte is a closing brace."""
    marked = f"concat(substring({data}, 1, length({data}) - 1), binary({_OBJECT_MARKER_SUFFIX}))"
    text = (
        f"if(endswith(string({data}), '}}'), try_validate_utf8(string({marked})), NULL)"
    )
    return _from_json(text, schema)


def _parse_via_variants(data: str, schema: Schema) -> str:
    """Parse fields as variants and keep type-compatible values. String fields accept any type."""
    text = f"try_validate_utf8(string({data}))"
    # Add a dummy member to empty objects so that the marker's leading comma is valid JSON.
    text = rf"""regexp_replace({text}, r'^[ \t\r\n]*\{{(?=\s*\}})', '{{"":null')"""
    text = rf"regexp_replace({text}, r'\}}[ \t\r\n]*\z', {_OBJECT_MARKER_SUFFIX})"
    non_string_fields = {
        name: dtype for name, dtype in schema.items() if dtype != "string"
    }
    parsed = _from_json(text, {**schema, **dict.fromkeys(non_string_fields, "variant")})

    values = {name: f"raw.{name}" for name in schema}
    values |= {
        name: _cast_if_compatible(f"raw.{name}", dtype)
        for name, dtype in non_string_fields.items()
    }
    # A variant cannot hold an object with duplicate keys, so such values only parse as strings.
    string_map = f"if(isnull(raw.{CORRUPT_RECORD_COLUMN}), NULL, {_parse_as_map(data)})"
    type_checks = "".join(
        f", if(isnull({values[name]}) AND coalesce(schema_of_variant(raw.{name}) != 'VOID',"
        f" isnotnull(texts['{name}'])), '{name}', NULL)"
        for name in non_string_fields
    )
    mistyped_fields = (
        f"transform(array({string_map}), texts -> concat_ws(','{type_checks}))[0]"
    )
    fields = "".join(f"'{name}', {value}, " for name, value in values.items())
    row = f"named_struct({fields}'{IS_OBJECT_COLUMN}', true, '{CORRUPT_RECORD_COLUMN}', {mistyped_fields})"
    return (
        f"transform(array({parsed}), raw -> if(raw.{IS_OBJECT_COLUMN}, {row}, NULL))[0]"
    )


def _cast_if_compatible(variant: str, dtype: str) -> str:
    condition = (
        f"schema_of_variant({variant}) RLIKE '{_COMPATIBLE_TYPE_PATTERNS[dtype]}'"
    )
    value = f"try_cast({variant} AS {dtype})"
    if dtype == "array<int>":
        # The cast turns an overflowing element into null instead of rejecting the whole array.
        condition += f" AND try_cast({variant} AS array<bigint>) = cast({value} AS array<bigint>)"
    return f"if({condition}, {value}, NULL)"
