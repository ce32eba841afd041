"""Column expressions for blank checks, label normalisation and comma-separated lists.

Whitespace here means any character up to U+0020, including spaces, tabs and line breaks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

UNKNOWN = "unknown"

_OUTER_PADDING = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"
_NUMERIC_ITEM = r"(?<![^,])[0-9]{1,18}(?![^,])"
_NON_NUMERIC_ITEM = r"(?:\A|,)(?![0-9]{1,18}(?:,|\z))"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(column) if isinstance(column, str) else column


def not_blank(text: Column | str) -> Column:
    """Return whether the text has a non-whitespace character. Null input gives false, not null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(r"[^\x00-\x20]")


def normalised(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return when(not_blank(text), lower(regexp_replace(text, _OUTER_PADDING, "")))


def or_unknown(label: Column | str) -> Column:
    """Replace null labels with 'unknown'."""
    return coalesce(label, lit(UNKNOWN))


def list_items(comma_list: Column | str) -> Column:
    """Split on commas and drop empty items, preserving order, whitespace and duplicates."""
    return array_remove(split(comma_list, ","), "")


def list_ids(comma_list: Column | str) -> Column:
    """Parse a comma-separated list into bigints, skipping items that are not 1 to 18 digits."""
    return regexp_extract_all(comma_list, lit(_NUMERIC_ITEM), 0).cast("array<bigint>")


def has_bad_item(comma_list: Column | str) -> Column:
    """Return whether a non-blank comma-separated list contains an empty item or an invalid id."""
    return not_blank(comma_list) & as_column(comma_list).rlike(_NON_NUMERIC_ITEM)


def exact_id(text: Column | str) -> Column:
    """Parse a canonical integer string as a bigint; return null for e.g. '007', ' 7' or 'g7'."""
    text = as_column(text)
    parsed_id = text.try_cast("bigint")
    return when(text.rlike(r"\A(?:0|-?[1-9][0-9]{0,18})\z"), parsed_id)
