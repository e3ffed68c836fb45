"""Text rules shared by the operators: one fold for names and searches, trimming, patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters of the desk's Spanish text and the plain letters they fold to.
ACCENTED = "áéíóúüñ"
PLAIN = "aeiouun"

# White space that trimming removes at both ends of a name.
_EDGE_BLANKS = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def as_column(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def fold(value: Column | str) -> Column:
    """Lower case, then fold accented letters, so equal names and searches ignore case and accents."""
    return F.translate(F.lower(as_column(value)), ACCENTED, PLAIN)


def trim_blanks(value: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included, not only spaces)."""
    return F.regexp_replace(as_column(value), _EDGE_BLANKS, "")


def is_blank(value: Column | str) -> Column:
    """NULL, empty, or white space only."""
    return F.coalesce(trim_blanks(value) == F.lit(""), F.lit(True))


def is_missing(value: Column | str) -> Column:
    """NULL or the empty string; white space alone is a value."""
    return as_column(value).isNull() | (as_column(value) == F.lit(""))


def contains_pattern(text: Column, query: str) -> Column:
    """`text` contains the folded `query`, where `%` and `_` in the query are wildcards.

    The query is not escaped, as the desk's search box sends it. A backslash before an ordinary
    character means that character. An empty or blank query matches everything, NULL text never.
    """
    if query.strip() == "":
        return F.lit(True)
    cleaned = []
    i = 0
    while i < len(query):
        ch = query[i]
        if ch == "\\" and i + 1 < len(query):
            # An escaped wildcard or backslash stays a pair; before other characters it means nothing.
            pair = query[i : i + 2]
            cleaned.append(pair if pair[1] in "%_\\" else pair[1])
            i += 2
            continue
        cleaned.append(ch)
        i += 1
    pattern = F.concat(F.lit("%"), fold(F.lit("".join(cleaned))), F.lit("%"))
    return F.coalesce(F.like(text, pattern), F.lit(False))


def zero_padded(value: Column | str, width: int = 4) -> Column:
    """Decimal digits left-padded with zeros to at least `width`; longer numbers stay whole."""
    return F.format_string(f"%0{width}d", as_column(value))
