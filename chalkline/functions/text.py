"""Normalize phone numbers, ids and labels, and generate surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

_MAX_ID = str(2**64 - 1)


def extract_digits(text: Column | str) -> Column:
    """Keep only ASCII digits so that differently formatted phone numbers compare equal."""
    return regexp_replace(text, "[^0-9]+", "")


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    return coalesce(text, lit("")) != ""


def phone_digits(text: Column | str) -> Column:
    """Return the digits of a phone number, or null if it has none."""
    return blank_to_null(extract_digits(text))


def strict_contact_id(text: Column | str) -> Column:
    """Normalize an unsigned 64-bit id so that ``7``, ``007`` and ``7.000`` match. Return null if invalid."""
    digits = regexp_extract(text, r"^0*([0-9]{1,20})(?:\.0*)?\z", 1)
    return when((digits != "") & (lpad(digits, 20, "0") <= _MAX_ID), digits)


def lenient_contact_id(text: Column | str) -> Column:
    """Extract an id from formats such as ``7.0`` or ``c-7``. Return null if no digits remain."""
    return blank_to_null(regexp_replace(text, r"\.0*\z|[^0-9]", ""))


def clean_label(text: Column | str) -> Column:
    """Trim spaces and uppercase a free-text label. Return null if it is blank."""
    return blank_to_null(upper(trim(text)))


def plain_form(text: Column | str) -> Column:
    """Normalize a name to lowercase letters and digits. Return null if it has none."""
    return blank_to_null(regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", ""))


def surrogate_key(*key_cols: Column | str) -> Column:
    """Hash a table's grain columns into a surrogate key, treating nulls as empty strings."""
    key_values = array(*(concat_ws("", col) for col in key_cols))
    return md5(array_join(key_values, "-"))


def wildcard_to_regex(pattern: Column | str) -> Column:
    """Convert a pattern with SQL LIKE wildcards (``%`` and ``_``) to an unanchored regex."""
    escaped = regexp_replace(pattern, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    return concat(lit("(?s)"), regexp_replace(translate(escaped, "_", "."), "%+", ".*"))
