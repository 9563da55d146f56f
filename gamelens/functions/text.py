"""Review text cleaning.

Cleaning expands a fixed list of English contractions and then removes every
character that is not an ASCII letter, digit, underscore or ASCII whitespace,
inserting nothing in its place.  Both steps are ``regexp_replace`` chains
evaluated in the JVM; cleaning twice gives the same text as cleaning once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The contractions that are expanded, each with its expansion.  Matching is
# case-sensitive and needs a straight apostrophe.
CONTRACTIONS = (
    ("don't", "do not"),
    ("doesn't", "does not"),
    ("it's", "it is"),
    ("can't", "can not"),
    ("won't", "will not"),
    ("didn't", "did not"),
    ("haven't", "have not"),
    ("hasn't", "has not"),
    ("I'm", "I am"),
    ("you're", "you are"),
    ("we're", "we are"),
)

# A contraction only counts when no ASCII word character touches it.
_WORD_CHAR = "[A-Za-z0-9_]"
# Everything but ASCII letters, digits, underscore and ASCII whitespace
# (space, tab, line feed, vertical tab, form feed, carriage return).  The named
# classes are these very characters, and take a tenth of the time of listed ones.
STRIP_PATTERN = "[^\\w\\s]+"


def contraction_pattern(word: str) -> str:
    """The word, with no ASCII word character directly before or after it.

    The pattern starts with the literal word so that the regex engine can
    scan for it quickly; the check of the character before the word is a
    lookbehind placed after it, reaching back over the word's own length.
    """
    return f"{word}(?<!{_WORD_CHAR}[\\s\\S]{{{len(word)}}})(?!{_WORD_CHAR})"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def expand_contractions(col: Column | str, mapping=CONTRACTIONS) -> Column:
    """Expand whole-word contractions; text without a straight apostrophe is left as is."""
    c = _as_col(col)
    expanded = c
    for word, full in mapping:
        expanded = F.regexp_replace(expanded, contraction_pattern(word), full)
    return F.when(F.instr(c, "'") > 0, expanded).otherwise(c)


def strip_punctuation(col: Column | str) -> Column:
    """Delete punctuation, symbols and non-ASCII characters without inserting spaces."""
    return F.regexp_replace(_as_col(col), STRIP_PATTERN, "")


def clean_review(col: Column | str) -> Column:
    """Expansion, then stripping: the text the sentiment model reads."""
    return strip_punctuation(expand_contractions(col))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def expand_contractions_sql(arg: str, mapping=CONTRACTIONS) -> str:
    """The expansion as a Spark SQL expression over the text argument ``arg``."""
    expr = arg
    for word, full in mapping:
        expr = f"regexp_replace({expr}, {_sql_literal(contraction_pattern(word))}, {_sql_literal(full)})"
    return f"CASE WHEN instr({arg}, {_sql_literal(chr(39))}) > 0 THEN {expr} ELSE {arg} END"
