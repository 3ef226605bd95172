"""Strict parsing of JSON lines in the `raw_json` column.

`with_json_fields` parses a fixed schema in one pass. `with_json` keeps the full document as a
variant, which preserves distinctions that a struct loses: missing versus null fields, and strings
versus numbers.

Spark's parsers stop after the first value and ignore trailing content. To detect it, each line is
wrapped in an array with its own hash appended as a sentinel, which must be the second element.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.parsing import AMOUNT_TYPE, read_amount
from tillwatch.session import set_missing_conf

_SENTINEL_SQL = "string(xxhash64(raw_json))"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# From the end of the previous match, capture the text up to the next unquoted number, then the number.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?=\s*[,}}\]])'
# Match the start of a numeric value that Spark would reformat.
_REFORMATTED_NUMBER_PATTERN = r'"\s*:\s*(?:-0|-?\d++[.eE])'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(df: DataFrame, schema: str) -> DataFrame:
    """Add a `fields` struct column, which is null unless the line is exactly one JSON object.

    Schema fields are strings, so they accept any JSON value as text. Numbers are quoted before
    parsing to preserve their original formatting: 1.50 becomes "1.50" and 1e3 becomes "1e3".
    """
    raw_json = F.col("raw_json")
    quoted_json = F.when(
        raw_json.rlike(_REFORMATTED_NUMBER_PATTERN),
        F.regexp_replace(raw_json, _NEXT_NUMBER, '$1"$2"'),
    )
    sentinel_suffix = F.expr(f"""concat(',{{"_seal":', {_SENTINEL_SQL}, '}}]')""")
    wrapped_json = F.concat(
        F.lit("["), quoted_json.otherwise(raw_json), sentinel_suffix
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{schema}, _seal string>>", _STRICT_JSON_OPTIONS
    )
    fields_sql = (
        f"if(get(_framed, 1)._seal = {_SENTINEL_SQL}, get(_framed, 0), NULL) AS fields"
    )
    return _parse_once(df, parsed).selectExpr(*df.columns, fields_sql)


def with_json(df: DataFrame) -> DataFrame:
    """Add `is_json` (true for exactly one JSON value) and `document` (that value, if an object).

    Duplicate keys are valid JSON, and the last value is kept. Spark only supports this through a
    session config, so this function enables it if it is unset.
    """
    set_missing_conf(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})
    parsed = F.expr(f"try_parse_json(concat('[', raw_json, ',', {_SENTINEL_SQL}, ']'))")
    is_json_sql = f"try_variant_get(_framed, '$[1]', 'string') <=> {_SENTINEL_SQL}"
    is_object_sql = rf"{is_json_sql} AND raw_json RLIKE r'\A\s*\{{'"
    document_sql = f"if({is_object_sql}, variant_get(_framed, '$[0]'), NULL)"
    return _parse_once(df, parsed).selectExpr(
        *df.columns,
        f"inline(array(struct({is_json_sql} AS is_json, {document_sql} AS document)))",
    )


def json_value(field: str, data_type: str = "variant") -> str:
    """Build SQL that extracts a `document` field, yielding null if it is missing or the cast fails."""
    return f"try_variant_get(document, '$.{field}', '{data_type}')"


def json_type(field: str) -> Column:
    """Return the field's Spark type name (e.g. STRING, BIGINT or VOID), or null if it is missing."""
    return F.expr(f"schema_of_variant({json_value(field)})")


def json_text(field: str) -> Column:
    """Return the field as an unescaped string, or null if it is missing or null."""
    return F.expr(json_value(field, "string"))


def json_amount(variant_sql: str) -> Column:
    """Parse a monetary amount from a variant holding any JSON number or a plain decimal string."""
    has_exponent = F.expr(f"schema_of_variant({variant_sql}) = 'DOUBLE'")
    return F.coalesce(
        read_amount(f"try_cast({variant_sql} AS string)"),
        F.when(has_exponent, F.expr(variant_sql).try_cast(AMOUNT_TYPE)),
    )


def _parse_once(df: DataFrame, parsed: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    return df.select("*", F.explode(F.array(parsed)).alias("_framed"))
