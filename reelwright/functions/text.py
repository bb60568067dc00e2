"""Column expressions for tokenizing text into search terms and word-cloud words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search term: two or more Unicode letters, numbers or underscores.
_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Word-cloud tokens may contain apostrophes, but a trailing 's is stripped. The first alternative
# consumes all-digit tokens without capturing them.
_WORD_END_PATTERN = r"(?:'[sS])?(?![\p{L}\p{N}_'])"
_CLOUD_WORD_PATTERN = (
    r"\p{Nd}+"
    + _WORD_END_PATTERN
    + r"|([\p{L}\p{N}_]++[\p{L}\p{N}_']*?)"
    + _WORD_END_PATTERN
)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def join_with_spaces(*parts: Column) -> Column:
    """Concatenate columns with single spaces, treating null as ''."""
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))


def search_terms(text: Column) -> Column:
    """Tokenize `text` into lowercase terms, preserving order and stop words. Null returns []."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM_PATTERN), 0
    )


def cloud_words(text: Column) -> Column:
    """Tokenize `text` into words, preserving order and case and dropping numbers and possessive suffixes."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_CLOUD_WORD_PATTERN), 1), "")


def singular(word: Column) -> Column:
    """Singularize a lowercase word by stripping a trailing 's', unless it ends in 'ss'."""
    looks_plural = word.endswith("s") & ~word.endswith("ss")
    return F.when(looks_plural, drop_last_char(word)).otherwise(word)


def drop_last_char(word: Column) -> Column:
    """Remove the last code point from `word`."""
    return F.left(word, F.length(word) - 1)


def field_name(label: Column) -> Column:
    """Normalize a free-text label such as ' Plot Summary ' to a snake_case column name."""
    return F.lower(F.translate(strip_whitespace(label), " ", "_"))
