"""Extract JSON payload values as strings while preserving numeric literals.

Spark converts a JSON number to a double even when the schema specifies a string, so the contact id
``4100062357.0`` would become ``4.100062357E9``. Such numbers are therefore prefixed with a marker and
single-quoted before parsing. This turns a numeric literal into a string and is harmless inside an
existing string. :func:`payload_text` strips the markers and quotes afterwards.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    replace,
    when,
)

_VERBATIM_MARKER = "\x7fverbatim\x7f"
_MARKED_NUMBER_PATTERN = (
    rf"([\x22\x27]?){_VERBATIM_MARKER}([-+.0-9eE]++)\1|{_VERBATIM_MARKER}"
)

_LOSSY_NUMBER_PATTERN = r"""(?sx)
    [,:\[\x20\t\r\n] (?= [-0-9]++[.eE] | -0 )                # any number but a plain integer follows
    (?<=(.))                                                 # captured late, which scans faster
    (-? (?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][-+]?[0-9]++)?)
    (?=[\s,\]}])
"""


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _wrap_text(prefix: str, text: Column | str, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))


def _parses_as_field(payload: Column | str) -> Column:
    """Strictly validate the raw payload as the value of an object field that the parser skips.

    The tokens that can follow a field value (a closing brace or another field) cannot follow an array
    element. A payload that parses in both contexts is therefore exactly one JSON value.
    """
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "bad",
    }
    return from_json(_wrap_text('{"v":', payload, "}"), "bad string", strict_options)[
        "bad"
    ].isNull()


def parse_payload(
    payload: Column | str, schema: str, *, reopened: bool = False
) -> Column:
    """Parse JSON using ``schema``, a DDL type with string leaves. Return null for invalid JSON.

    Extract leaf values with :func:`payload_text`. Set ``reopened`` if they will be passed to
    :func:`parse_nested_payload`, so that it can distinguish an array or object from a string that
    looks like one.
    """
    # Escape existing single quotes to distinguish them from those added around numbers.
    document = _replace(_wrap_text("[", payload, "]"), "'", r"\u0027")
    for open_bracket in "[{" if reopened else "":
        document = _replace(
            document, f'"{open_bracket}', f'"{_VERBATIM_MARKER}{open_bracket}'
        )
    document = regexp_replace(
        document, _LOSSY_NUMBER_PATTERN, f"$1'{_VERBATIM_MARKER}$2'"
    )
    return when(
        _parses_as_field(payload), get(from_json(document, f"array<{schema}>"), 0)
    )


def parse_nested_payload(leaf: Column, schema: str) -> Column:
    """Parse a leaf from :func:`parse_payload` as an array or struct, or return null on a type mismatch."""
    open_bracket = "[" if schema.startswith("array") else "{"
    return when(leaf.startswith(open_bracket), from_json(leaf, schema))


def _leaf_text_sql(field_path: str) -> str:
    strip_markers_sql = (
        f"regexp_replace({field_path}, r'{_MARKED_NUMBER_PATTERN}', '$2')"
    )
    return f"coalesce(if(contains({field_path}, '{_VERBATIM_MARKER}'), {strip_markers_sql}, {field_path}), '')"


def payload_text(field_path: str) -> Column:
    """Extract the leaf value at a path such as ``page.id`` as a string.

    Strings are returned unquoted, other values as compact JSON, and null or missing values as ``''``.
    """
    return expr(_leaf_text_sql(field_path))


def first_element_field(payload: Column | str, field: str) -> Column:
    """Extract a field from a JSON array's first element, regardless of the other elements' types.

    The value is formatted as in :func:`payload_text`.
    """
    schema = f"struct<{field}: string>"
    parsed = get(parse_payload(payload, f"array<{schema}>"), 0)
    fallback = parse_nested_payload(
        get(parse_payload(payload, "array<string>", reopened=True), 0), schema
    )
    return coalesce(
        regexp_replace(coalesce(parsed, fallback)[field], _MARKED_NUMBER_PATTERN, "$2"),
        lit(""),
    )


def payload_fields(payload: Column | str, *fields: str) -> Column:
    """Extract top-level JSON fields into separate columns, formatted as in :func:`payload_text`.

    Uses a Spark generator so that the object is parsed only once, regardless of downstream filters.
    """
    parsed = parse_payload(
        payload, f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    )
    fields_sql = ", ".join(
        f"{_leaf_text_sql(f'parsed.{name}')} AS {name}" for name in fields
    )
    extract_fields = expr(f"parsed -> struct({fields_sql})")
    return inline(call_function("transform", array(parsed), extract_fields))
