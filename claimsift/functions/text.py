"""Text tokenization and cleaning. Null text is treated as an empty string throughout."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    trim,
    when,
    zip_with,
)

from claimsift.functions import ColumnOrName

# Java's \w and \s cover ASCII only, so the Unicode classes are explicit; \p{Punct} is the 32 ASCII punctuation marks.
# Repeated groups are possessive, which keeps matching iterative on texts of any length.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_SPACE = r"\p{IsWhite_Space}"
_WORD_PATTERN = rf"{_WORD_CHARACTER}+(?:[-.']{_WORD_CHARACTER}+)*+"
_BASIC_PUNCTUATION = r"'.,()!?"


def _extract_matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def tokenize(text: ColumnOrName) -> Column:
    """Split into word and punctuation tokens, preserving case; ``low-fat``, ``didn't`` and ``3.5`` are not split."""
    return _extract_matches(text, rf"{_WORD_PATTERN}|[^{_SPACE}]")


def word_tokens(text: ColumnOrName) -> Column:
    """Extract the same tokens as :func:`tokenize`, excluding punctuation, in a single pass."""
    return _extract_matches(text, _WORD_PATTERN)


def is_word(token: Column) -> Column:
    """Check whether a token starts with a letter, a number or an underscore."""
    return token.rlike(f"^{_WORD_CHARACTER}")


def drop_punctuation_tokens(tokens: ColumnOrName) -> Column:
    """Keep only the word tokens in a token array."""
    return F.filter(tokens, is_word)


def lowercase_tokens(
    text: ColumnOrName, tokenizer: Callable[[ColumnOrName], Column] = tokenize
) -> Column:
    """Tokenize the text and lowercase each token.

    Lowercasing the whole text first is several times faster and gives the same tokens, except for two letters: the
    dotted capital I gains a combining mark, and the lowercase form of capital sigma is context-dependent.
    """
    fallback = split(lower(array_join(tokenizer(text), " ")), " ")
    return when(regexp_like(text, lit("[İΣ]")), fallback).otherwise(
        tokenizer(lower(text))
    )


def split_words(text: ColumnOrName) -> Column:
    """Split normalized text on spaces. Empty text produces an empty array."""
    return array_remove(split(null_to_empty(text), " "), "")


def word_terms(text: ColumnOrName) -> Column:
    """Extract lowercase terms of two or more word characters for count and TF-IDF features."""
    return _extract_matches(lower(text), _WORD_CHARACTER + "{2,}")


def spaced_terms(text: ColumnOrName) -> Column:
    """Lowercase the text and split it on whitespace and ASCII punctuation other than apostrophes."""
    return _extract_matches(lower(text), rf"['[^\p{{Punct}}{_SPACE}]]+")


def basic_terms(text: ColumnOrName) -> Column:
    """Extract lowercase words and basic punctuation, dropping double quotes, HTML breaks, colons and semicolons."""
    normalized = regexp_replace(replace(lower(text), lit('"')), "<br />|[;:]", " ")
    return _extract_matches(
        normalized, f"[{_BASIC_PUNCTUATION}]|[^{_BASIC_PUNCTUATION}{_SPACE}]+"
    )


def clean_text(text: ColumnOrName) -> Column:
    """Lowercase the text, remove digits, ASCII punctuation and standalone ASCII letters, and normalize whitespace."""
    letters = lower(regexp_replace(null_to_empty(text), r"[\p{Nd}\p{Punct}]+", ""))
    words = regexp_replace(
        concat(lit(" "), letters), r"([^\p{L}\p{N}])[a-z](?![\p{L}\p{N}])", "$1"
    )
    return trim(regexp_replace(words, f"{_SPACE}+", " "))


def tagged_terms(tagged: ColumnOrName) -> Column:
    """Split :func:`render_tags` output into lowercase terms: each quoted token, then its slash-prefixed tag."""
    return regexp_extract_all(
        lower(null_to_empty(tagged)), lit(r'(?s)"[^"]*"|/.*?(?=,"|\z)'), 0
    )


def lowercase_words(text: ColumnOrName) -> Column:
    """Lowercase the text and split it on spaces."""
    return split_words(lower(text))


def render_tags(tokens: ColumnOrName, tags: ColumnOrName) -> Column:
    """Format tokens and their tags as comma-separated ``"token"/TAG`` items."""
    items = zip_with(
        tokens, tags, lambda token, tag: concat(lit('"'), token, lit('"/'), tag)
    )
    return array_join(items, ",")
