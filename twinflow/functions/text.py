"""Text rules for descriptions, comments and file names.

White space here is the set JavaScript's ``trim`` and ``\\s`` use, which is
wider than Java's ``\\s`` and Spark's ``trim``; the patterns spell it out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters: tab, LF, VT, FF, CR, space, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 and U+FEFF.
WS_CLASS = "[\\t\\n\\x0B\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"
# Leading or trailing white space; \z, because $ would stop before a final LF.
TRIM_PATTERN = f"^{WS_CLASS}+|{WS_CLASS}+\\z"
# The leftmost attribute-free <div> (any case) closed by </div> with no line
# break (CR, LF, U+2028, U+2029) in between; group 1 is its content.
BARE_DIV_PATTERN = "(?i)<div>([^\\n\\r\\x{2028}\\x{2029}]*?)</div>"


def ws_trim(c: Column) -> Column:
    """Strip white space from both ends."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def remove_ws(c: Column) -> Column:
    """Remove every white space character, wherever it stands."""
    return F.regexp_replace(c, WS_CLASS, "")


def _bare_div_text(html: Column) -> Column:
    return ws_trim(F.regexp_extract(html, BARE_DIV_PATTERN, 1))


def description_text(html: Column) -> Column:
    """Issue description from ticket HTML.

    The trimmed content of the first bare ``<div>``; else the text before the
    first LF, trimmed; else the whole input, untrimmed. NULL stays NULL.
    """
    return (F.when(html.rlike(BARE_DIV_PATTERN), _bare_div_text(html))
            .when(F.instr(html, "\n") > 0, ws_trim(F.substring_index(html, "\n", 1)))
            .otherwise(html))


def comment_text(html: Column) -> Column:
    """Issue comment from ticket comment HTML: the first bare ``<div>``'s
    trimmed content, else the whole comment untrimmed. NULL stays NULL."""
    return F.when(html.rlike(BARE_DIV_PATTERN), _bare_div_text(html)).otherwise(html)
