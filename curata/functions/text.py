"""Text expressions for chunking and keyword search, evaluated in the JVM.

Whitespace follows Unicode and includes the no-break spaces and the information
separators U+001C..U+001F; Java's ``\\s`` misses several of these, and Spark's ``trim``
removes only U+0020, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters: tab, line feed, vertical tab, form feed, carriage
# return, U+001C..U+001F, space, next line, no-break space, ogham space mark,
# U+2000..U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# A sentence ends at '.', '!' or '?' followed by a run of whitespace.
SENTENCE_BREAK = r"(?<=[.!?])" + WHITESPACE + "+"
# A token is a maximal run of Unicode letters, numbers and underscores.
TOKEN = r"[\p{L}\p{N}_]+"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def code_points(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)


def sentences(text: Column) -> Column:
    """Sentence pieces of ``text``: split after a mark and whitespace, stripped, empties dropped.

    When nothing is left the unstripped text is the only piece.
    """
    pieces = F.filter(
        F.transform(F.split(text, SENTENCE_BREAK, -1), strip_whitespace),
        lambda s: s != "",
    )
    return F.when(F.size(pieces) > 0, pieces).otherwise(F.array(text))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens, left to right, repeats kept; null text gives an empty list."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)
