"""Helpers to clean, join and split user-entered text. Transformations propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    trim,
    upper,
)

from reconflow.functions.columns import ColumnOrName, column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LETTERS = r"\p{L}"
DIGITS = r"\p{N}"
KEY_SEPARATOR = "|"
MONEY_TYPE = "decimal(12,2)"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_null(text: ColumnOrName) -> Column:
    return nullif(strip(text), lit(""))


def is_blank(text: ColumnOrName) -> Column:
    return coalesce(strip(text), lit("")) == ""


def normalize_key(text: ColumnOrName) -> Column:
    """Strip and upper-case a name or code for matching. Blank values become null."""
    return upper(strip_to_null(text))


def normalize_email(text: ColumnOrName) -> Column:
    """Strip and lower-case an email address for matching. Blank values become null."""
    return lower(strip_to_null(text))


def mailbox(email: ColumnOrName, characters: str = LETTERS + DIGITS) -> Column:
    """Extract the letters and digits of an email's local part, often reused across providers.

    Returns null if the local part contains none of the allowed ``characters``.
    """
    local_part = regexp_replace(substring_index(email, "@", 1), f"[^{characters}]+", "")
    return nullif(local_part, lit(""))


def sentence_case(text: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case the rest: MARY ANN becomes Mary ann."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def fold(text: ColumnOrName) -> Column:
    """Normalise text to lower-case, single-spaced tokens of letters, digits and underscores."""
    return trim(regexp_replace(lower(text), f"[^{LETTERS}{DIGITS}_]+", " "))


def split_words(folded: ColumnOrName) -> Column:
    return array_remove(split(folded, " "), "")


def fold_sorted(text: ColumnOrName) -> Column:
    """Normalise text and sort its tokens for order-insensitive comparison."""
    return array_join(sort_array(split_words(fold(text))), " ")


def grams(text: ColumnOrName, width: int) -> Column:
    """Return the distinct character n-grams of length ``width``; empty for shorter strings."""
    return array_distinct(regexp_extract_all(text, lit(rf"(?s)(?=(.{{{width}}})).")))


def word_bigrams(folded: ColumnOrName) -> Column:
    """Return the distinct character bigrams of the space-padded words, regardless of word order."""
    return grams(concat(lit(" "), folded, lit(" ")), 2)


def composite_key(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Build a pipe-delimited key from two parts. Returns null if either part is null."""
    return concat(first, lit(KEY_SEPARATOR), second)


def parse_title_account(title: ColumnOrName) -> dict[str, Column]:
    """Parse a variant title ``id|name`` into ``account_id`` and upper-cased ``account_name``."""
    parts = split(title, f"[{KEY_SEPARATOR}]")
    return {
        "account_id": strip(get(parts, 0)),
        "account_name": upper(strip(get(parts, 1))),
    }


def whole_number(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits, optionally padded, as a bigint. Returns null otherwise."""
    return regexp_extract(strip(text), r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def money(text: ColumnOrName) -> Column:
    """Parse a monetary amount to two decimal places. Returns null for non-numeric input."""
    return column(text).try_cast(MONEY_TYPE)
