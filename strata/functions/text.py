"""Tokenizers and text normalisation, all built from JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java's \S is the complement of the six ASCII white-space characters
# (space, tab, line feed, vertical tab, form feed, carriage return), so
# extracting its runs splits at white-space runs and never yields an empty token.
_NON_WHITESPACE_RUN = r"\S+"
# The scripting tool's default tokenizer splits at these six characters:
# space, double quote, comma, left and right parenthesis, star.
TOKENIZE_DELIMITERS = r'[ ",()*]'
# A maximal run of Unicode letters and decimal digits.
_TERM_RUN = r"[\p{L}\p{Nd}]+"
# Any single code point, line breaks included.
_ONE_CODE_POINT = r"(?s)."


def tokens_whitespace(col: Column) -> Column:
    """Tokens separated by runs of ASCII white space; no empty tokens."""
    return F.regexp_extract_all(col, F.lit(_NON_WHITESPACE_RUN), 0)


def tokens_space(col: Column, keep_empty: bool = False) -> Column:
    """Tokens separated by each single space character.

    Empty pieces (doubled, leading or trailing spaces, empty lines) are dropped
    unless ``keep_empty`` is set, in which case every piece is kept.
    """
    pieces = F.split(col, " ")
    return pieces if keep_empty else F.array_remove(pieces, "")


def tokens_delimiters(col: Column, delimiters: str = TOKENIZE_DELIMITERS) -> Column:
    """Tokens separated by any one character of a regex character class."""
    return F.array_remove(F.split(col, delimiters), "")


def characters(col: Column) -> Column:
    """The string as an array of one-code-point strings."""
    return F.regexp_extract_all(col, F.lit(_ONE_CODE_POINT), 0)


def word_terms(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(col, F.lit(_TERM_RUN), 0), F.lower)


def fold_case(col: Column) -> Column:
    """Lower-case for case-insensitive comparison."""
    return F.lower(col)


def canonical_term(token: Column, exact: list[str], any_case: list[str]) -> Column:
    """Map a token to the listed term it stands for, or null.

    Terms in ``exact`` match only their exact spelling; terms in ``any_case``
    match in any letter case and are reported under the listed spelling.
    """
    result = F.lit(None).cast("string")
    for term in reversed(any_case):
        result = F.when(F.lower(token) == term.lower(), F.lit(term)).otherwise(result)
    for term in reversed(exact):
        result = F.when(token == term, F.lit(term)).otherwise(result)
    return result
