"""Normalisation and display formatting for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column

# Characters that separate words in a display name, in addition to whitespace.
WORD_DELIMITERS = '[]{}()/|\\<>!?@"^#$&~_,.:;*%+-'

_WORD_START = (
    "(?U)(?<=[\\s" + "".join("\\" + delimiter for delimiter in WORD_DELIMITERS) + "])"
)


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label for comparison, replacing null with an empty string."""
    return F.lower(F.trim(F.coalesce(text, F.lit(""))))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return F.when(text != "", text)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise the first letter of each word: 'a_b c.com' becomes 'A_B C.Com'."""

    def capitalize_word(word: Column) -> Column:
        return F.concat(F.upper(word.substr(1, 1)), F.substr(word, F.lit(2)))

    return F.array_join(F.transform(F.split(text, _WORD_START), capitalize_word), "")
