"""Title casing as the warehouse joins and keys names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a word and form a token of their own: white space and
# [ ] ( ) { } / | \ < > ! ? @ " ^ # $ & ~ _ , . : ; * % + -
# The apostrophe is deliberately absent, so "o'neil" becomes "O'neil".
WORD_DELIMITERS = r"\s\[\](){}/|\\<>!?@\"^#$&~_,.:;*%+\-"

# A token is a maximal run of non-delimiters, or one delimiter character.
TOKEN_PATTERN = f"[^{WORD_DELIMITERS}]+|[{WORD_DELIMITERS}]"

_REST = 2147483647

# Greek letters with an iota below: their capitals are single characters too, though upper() writes out the iota.
_IOTA_STARTS = [(0x1F80, 8), (0x1F90, 8), (0x1FA0, 8)]
_IOTA_SMALL = "".join(chr(start + k) for start, n in _IOTA_STARTS for k in range(n)) + "\u1fb3\u1fc3\u1ff3"
_IOTA_CAPITAL = "".join(chr(start + n + k) for start, n in _IOTA_STARTS for k in range(n)) + "\u1fbc\u1fcc\u1ffc"


def _capitalise(token: Column) -> Column:
    first = F.substring(token, 1, 1)
    upper = F.upper(first)
    # Simple case mapping: a character whose full upper case is longer than
    # one character (the sharp s becomes "SS") keeps its own form.
    first_upper = F.when(F.length(upper) == 1, upper).otherwise(
        F.translate(first, _IOTA_SMALL, _IOTA_CAPITAL))
    # Lower case must not depend on the neighbours or add characters either: the
    # sigma has a form for word ends, and the dotted I becomes two characters.
    rest = F.translate(F.substring(token, 2, _REST), "\u03a3\u0130", "\u03c3i")
    return F.concat(first_upper, F.lower(rest))


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Delimiters are kept and nothing is trimmed, so the result has the same
    characters as the input apart from case. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, _capitalise), "")


def squeeze_spaces(col: Column | str) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"\s+", " "))
