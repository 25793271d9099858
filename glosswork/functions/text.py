"""Text column builders: accent folding, URL glosses, label cells, headwords.

Every function takes and returns a ``Column`` built from Spark SQL
expressions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NEXT_PAGE = "next-page"
UNKNOWN_GRAMMAR = "unknow"   # spelling used by the crawled data for an unparsed label
NO_VIDEO = "no-video"        # sentinel written when a sign page has no video
SITE_ROOT = "https://signs.example.org"


def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Build the accent-folding map from the Unicode canonical decomposition.

    A character whose decomposition (NFD), with combining marks dropped, is
    one other character goes into a ``translate`` table; longer results
    become explicit replacements.
    """
    src, dst, multi = [], [], {}
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        # Only characters with a canonical decomposition can change.
        if unicodedata.decomposition(ch)[:1] in ("", "<"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(c))
        if base == ch or not base:
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi[ch] = base
    return "".join(src), "".join(dst), multi


_FOLD_FROM, _FOLD_TO, _FOLD_MULTI = _fold_tables()

# Characters folded beyond the canonical decomposition: sharp s and the
# Spanish inverted question and exclamation marks.
EXTRA_FOLDS = {"ß": "ss", "¿": "?", "¡": "!"}


def fold_ascii(col: Column, marks: bool = True) -> Column:
    """Remove accents (decompose, drop combining marks) and fold ß to ss.

    With ``marks`` the inverted marks ¿ and ¡ also become ? and !.
    """
    out = F.translate(col, _FOLD_FROM, _FOLD_TO)
    for ch, rep in _FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    out = F.regexp_replace(out, r"\p{M}+", "")
    out = F.replace(out, F.lit("ß"), F.lit("ss"))
    if marks:
        out = F.translate(out, "¿¡", "?!")
    return out


def fold_lower(col: Column) -> Column:
    """Fold to ASCII, then lower-case (link texts and headwords)."""
    return F.lower(fold_ascii(col))


def lower_fold(col: Column) -> Column:
    """Lower-case, then fold accents (grammar categories)."""
    return fold_ascii(F.lower(col), marks=False)


def _percent_decode(col: Column) -> Column:
    """Form-decode: '+' becomes a blank, %XX are UTF-8 bytes, a lone % stays.

    Malformed byte sequences decode to U+FFFD; a '%' not followed by two hex
    digits is escaped first so that it survives the decoder.
    """
    return F.try_url_decode(F.regexp_replace(col, r"%(?![0-9A-Fa-f]{2})", "%25"))


def url_gloss(href: Column) -> Column:
    """The gloss a sign link carries in its query string.

    Take the query part (after the first '?', before any '#'), the first
    ``q`` parameter with a non-empty raw value, form-decode it, percent-decode
    it once more keeping '+', then turn '+' into a blank. No ``q`` gives ''
    and a null link gives null.
    """
    query = F.regexp_extract(href, r"^[^?#]*[?]([^#]*)", 1)
    first_q = _percent_decode(F.regexp_extract(query, r"(?:^|&)q=([^&]+)", 1))
    second = _percent_decode(F.regexp_replace(first_q, r"\+", "%2B"))
    return F.translate(second, "+", " ")


def last_token(col: Column) -> Column:
    """Last single-blank separated piece ('' when the text ends in a blank)."""
    return F.element_at(F.split(col, " "), -1)


def label_cell(text: Column) -> Column:
    """Parse a sign-list anchor text into ``struct(gloss, grammar_categorie)``.

    No newline: a next-page link. Exactly five newline pieces: the last
    blank-separated token of piece 1 and piece 3 (counting from 0).
    Otherwise the whole text with the unknown marker.
    """
    pieces = F.split(text, "\n")
    five = F.size(pieces) == 5
    gloss = (F.when(~text.contains("\n"), text)
             .when(five, last_token(F.get(pieces, 1)))
             .otherwise(text))
    grammar = (F.when(~text.contains("\n"), F.lit(NEXT_PAGE))
               .when(five, last_token(F.get(pieces, 3)))
               .otherwise(F.lit(UNKNOWN_GRAMMAR)))
    return F.struct(gloss.alias("gloss"), grammar.alias("grammar_categorie"))


def label_gloss(text: Column) -> Column:
    """Label-cell gloss of a five-piece cell, else null."""
    pieces = F.split(text, "\n")
    return F.when(F.size(pieces) == 5, last_token(F.get(pieces, 1)))


def trim_headword(col: Column) -> Column:
    """Trim gender, sense and marks from a folded, lower-cased headword.

    In order: the part before the first '/', the part before the first '(',
    then the piece after the first '?' (up to the next one) when a '?' is
    present, and the same for '!'. Blanks are not trimmed.
    """
    x = F.split_part(col, F.lit("/"), F.lit(1))
    x = F.split_part(x, F.lit("("), F.lit(1))
    x = F.when(x.contains("?"), F.split_part(x, F.lit("?"), F.lit(2))).otherwise(x)
    x = F.when(x.contains("!"), F.split_part(x, F.lit("!"), F.lit(2))).otherwise(x)
    return x


def strip_query(url: Column) -> Column:
    """URL with any query and fragment removed."""
    return F.regexp_replace(url, r"[?#].*$", "")


def category_from_file(file_name: Column) -> Column:
    """Category of a backup file: its name before the first dot."""
    return F.substring_index(file_name, ".", 1)
