"""Anchor extraction from ticket description HTML, without a DOM.

Comments and scripts are removed first, in one pass from the left, so that
anchors inside them do not count and what looks like a comment inside a script or
a quoted value hides nothing. Every remaining ``<a ...>`` is one reference,
in document order.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinflow.functions.text import remove_ws

# A quoted value is one unit, so a ">" or "href=" inside it ends or begins nothing.
_OPEN_TAG = r"""<a(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)?>"""
# Comments, script elements and, as group 1, any other tag: the leftmost decides what it is.
_SCRIPT_TAG = _OPEN_TAG.replace("<a", "<script", 1)
HIDDEN_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|{_SCRIPT_TAG}.*?(?:</script\s*>|\z)|({_OPEN_TAG.replace('<a', '</?[a-z][^\\s>]*+', 1)})"
# An anchor without an end tag ends where the next one begins, or with the text.
ANCHOR_PATTERN = rf"(?is){_OPEN_TAG}.*?(?=</a\s*>|<a[\s>]|\z)"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"']++)"""
HREF_PATTERN = rf"""(?is)^<a(?:\s++(?!href\s*=)[^\s=>]++(?:\s*+=\s*+{_VALUE})?+)*+\s++href\s*+=\s*+("[^"]*+"|'[^']*+')"""
INNER_PATTERN = rf"(?is)^{_OPEN_TAG}(.*)$"


def strip_hidden(html: Column) -> Column:
    """Remove HTML comments and script elements."""
    return F.when(html.rlike("(?i)<!--|<script"), F.regexp_replace(html, HIDDEN_PATTERN, "$1")).otherwise(html)


def anchors(html: Column) -> Column:
    """Array of the anchor elements' source text, in document order."""
    return F.regexp_extract_all(strip_hidden(html), F.lit(ANCHOR_PATTERN), 0)


def decode_entities(c: Column) -> Column:
    """Decode character references in an attribute value.

    Named references are those of HTML; numeric ones (``&#39;``, ``&#x2F;``) go by code
    point, with U+FFFD for those that name no character. Each reference is
    decoded once, so ``&amp;lt;`` becomes ``&lt;``.
    """
    # Each piece after a split on "&" starts with the rest of one reference.
    parts = F.split(c, "&")
    # The few that nearly all values use are told apart without a search.
    common = {"amp;": "&", "quot;": '"', "lt;": "<", "gt;": ">", "nbsp;": "\u00a0"}
    # One constant, which Spark turns into a map while planning.
    named = F.from_json(F.lit(json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})), "map<string,string>")

    def piece(p: Column) -> Column:
        digits = F.regexp_extract(p, "^#0*([0-9]*);", 1)
        hexa = F.regexp_extract(p, "^#[xX]0*([0-9a-fA-F]*);", 1)
        # Longer numbers than these are beyond the last code point.
        code = (F.when(p.rlike("^#[0-9]+;"), F.when(F.length(digits) > 7, 0).when(digits == "", 0).otherwise(digits.try_cast("int")))
                .when(p.rlike("^#[xX][0-9a-fA-F]+;"), F.when(F.length(hexa) > 6, 0).when(hexa == "", 0).otherwise(F.conv(hexa, 16, 10).try_cast("int"))))
        valid = (code > 0) & (code < 0x110000) & ~code.between(0xD800, 0xDFFF)
        text = F.when(code.isNotNull(), _code_point(F.when(valid, code).otherwise(0xFFFD))).otherwise(
            F.try_element_at(named, F.regexp_extract(p, "^([A-Za-z][A-Za-z0-9]*);", 1)))
        known = F
        for name, char in common.items():
            known = known.when(p.startswith(name), F.concat(F.lit(char), F.substring(p, len(name) + 1, 2 ** 31 - 1)))
        return known.when(text.isNull(), F.concat(F.lit("&"), p)).otherwise(F.concat(text, F.regexp_replace(p, "^[^;]*;", "")))

    decoded = F.concat(F.element_at(parts, 1), F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), piece), ""))
    return F.when(c.contains("&"), decoded).otherwise(c)


def _code_point(code: Column) -> Column:
    """A Unicode code point to its one-character string, via its UTF-8 bytes."""
    def byte(value: Column) -> Column:
        return F.lpad(F.hex(value), 2, "0")

    def cont(shift: int) -> Column:
        return byte(F.lit(0x80) + F.shiftright(code, shift).bitwiseAND(0x3F))

    utf8 = (F.when(code < 0x80, byte(code))
            .when(code < 0x800, F.concat(byte(F.lit(0xC0) + F.shiftright(code, 6)), cont(0)))
            .when(code < 0x10000, F.concat(byte(F.lit(0xE0) + F.shiftright(code, 12)), cont(6), cont(0)))
            .otherwise(F.concat(byte(F.lit(0xF0) + F.shiftright(code, 18)), cont(12), cont(6), cont(0))))
    return F.decode(F.unhex(utf8), "UTF-8")


def href(anchor: Column) -> Column:
    """The decoded, quoted ``href`` value of an anchor; NULL without one."""
    value = F.regexp_extract(anchor, HREF_PATTERN, 1)
    return decode_entities(F.when(value != "", F.regexp_replace(value, """^["']|["']$""", "")))


def attachment_id(href_value: Column) -> Column:
    """Part of the href after its first 'attachments/', up to the next one or
    the end, query string included; NULL for an ordinary hyperlink."""
    return F.get(F.split(href_value, "attachments/"), 1)


def anchor_name(anchor: Column) -> Column:
    """The anchor's inner HTML with every white space character removed."""
    return remove_ws(F.regexp_extract(anchor, INNER_PATTERN, 1))
