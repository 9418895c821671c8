"""Column expressions for state codes, category tags and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders used in reports for a missing state or category.
UNKNOWN_STATE = "XX"
UNKNOWN_CATEGORY = "Unknown"

# A valid state code is exactly two uppercase letters; `\z` rejects a trailing newline.
STATE_PATTERN = r"\A[A-Z]{2}\z"

# Values that represent an empty list in exports.
EMPTY_LIST_VALUES = ("", "None")

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_state_code(state: Column) -> Column:
    """Check whether `state` is a valid state code; false for null."""
    return F.coalesce(state.rlike(STATE_PATTERN), F.lit(False))


def clean_state(state: Column) -> Column:
    """Replace null or invalid state codes with `XX`. Values are not trimmed or uppercased."""
    return F.when(is_state_code(state), state).otherwise(UNKNOWN_STATE)


def state_or_unknown(state: Column) -> Column:
    """Replace a null state with `XX`, leaving malformed values unchanged."""
    return F.coalesce(state, F.lit(UNKNOWN_STATE))


def main_category(categories: Column) -> Column:
    """Return the first comma-separated tag with whitespace trimmed, or `Unknown` for null."""
    first_tag = F.substring_index(categories, ",", 1)
    return F.coalesce(
        F.btrim(first_tag, F.lit(WHITESPACE_CHARS)), F.lit(UNKNOWN_CATEGORY)
    )


def count_parts(text: Column, separator: str) -> Column:
    """Count the parts of `text` split on `separator`: 1 for an empty string, null for null.

    Lists can be megabytes long, so this counts separators instead of building an array of parts.
    """
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(separator))
    )
    return (removed_bytes / len(separator.encode())).cast("int") + 1


def count_list_entries(text: Column, separator: str) -> Column:
    """Like `count_parts`, but return 0 for null and for `EMPTY_LIST_VALUES`."""
    return F.when(
        ~text.isin(*EMPTY_LIST_VALUES), count_parts(text, separator)
    ).otherwise(0)
