"""Personal data in texts, with SQL functions only.

Regular expressions propose spans. Checksums confirm what has one: Luhn for
payment cards, mod-97 for bank accounts. Words just before a span adjust its
score. Positions are code points, and ends are exclusive.

Built-in functions return matches but not where they lie. The text between
the matches comes from splitting at the same pattern, so the lengths of both,
added up, give the positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
# Doubled digits of the Luhn sum; the rightmost digit counts once.
_LUHN = (f"aggregate(split(reverse({_DIGITS}), ''), named_struct('s', 0, 'k', 0), (a, d) -> named_struct("
         "'s', a.s + IF(a.k = 0, CAST(d AS INT), CAST(substr('0246813579', CAST(d AS INT) + 1, 1) AS INT)), "
         "'k', 1 - a.k), a -> a.s % 10 = 0)")
# The account number with its first four characters last, letters as 10 to 35, leaves 1 when divided by 97.
_MOD97 = ("aggregate(split(concat(substr(replace(m, ' ', ''), 5), substr(replace(m, ' ', ''), 1, 4)), ''), 0, (a, c) -> "
          "IF(c BETWEEN '0' AND '9', (a * 10 + ascii(c) - 48) % 97, (a * 100 + ascii(c) - 55) % 97), a -> a = 1)")
# Characters of an account number by country, with the countries that use such numbers outside the official registry.
_IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# The size is fixed by the country, so words and numbers after the account are never taken for a part of it.
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in _IBAN_SIZES.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` proposes spans, left to right, without overlap; ``valid`` is an
    SQL condition on the match ``m``. ``hint`` is a cheap pattern that every
    text with a match has. ``score`` is the trust in a confirmed match, to which
    ``near`` words before it add; below 0.5 a span is dropped.
    """

    name: str
    pattern: str
    valid: str
    hint: str
    score: float = 1.0
    near: str = ""


#: Loops are possessive and start where a run starts, so time stays in
#: proportion to the text however long a run of digits or letters is.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", f"m RLIKE '^{_BYTE}(?:[.]{_BYTE}){{3}}$'", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_LUHN}", "[0-9][0-9 -]{10}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15", r"\+[0-9]"),
)

MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _MOD97, "[A-Z]{2}[0-9]{2}"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "m NOT RLIKE '^(?:000|666|9)|-00-|0000$'",
         "[0-9]-[0-9]{2}-[0-9]", 0.6),
    Kind("phone_local", r"(?<![0-9+().-])(?:\([0-9]{2,4}\)\x20?|0[0-9]{2,4}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9-])",
         f"length({_DIGITS}) BETWEEN 9 AND 12", r"[0-9][)\x20/-]", 0.3,
         r"(?i)(?:phone|tel|call|mobile|fax|telefon|t[eé]l[eé]fono|appel)[^\n]{0,12}$"),
)

KINDS = BASE_KINDS + MORE_KINDS
CONTEXT = 30
#: Characters of a text that masking looks at together.
CHUNK = 512


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", "\\x27") + "'"


def _running(values: str, step: str) -> str:
    """Running result of ``step`` (of x and y) over an array of numbers, in a few passes over all of it.

    The first pass joins neighbours, the next those two apart, then four, and so on.
    """
    return (f"transform(array({values}), v -> aggregate(sequence(0, CAST(log2(size(v) + 1) AS INT)), v, (s, k) -> transform(s, "
            f"(x, i) -> IF(i >= shiftleft(1, k), {step.format(x='x', y='get(s, i - shiftleft(1, k))')}, x))))[0]")


def _spans(kind: Kind, rank: int, text: str) -> Column:
    """Confirmed spans of one kind as an array of (start, rank, end, kind, score)."""
    p = _quoted(kind.pattern)
    matches = f"transform(regexp_extract_all({text}, {p}, 0), m -> named_struct('m', m, 'ok', {kind.valid}))"
    gaps = f"transform(split({text}, {p}, -1), g -> length(g))"
    # The gap after the last match comes without one, and the filter drops it.
    parts = f"transform(arrays_zip({gaps}, {matches}), x -> named_struct('m', x.`1`.m, 'ok', x.`1`.ok, 'n', x.`0` + coalesce(length(x.`1`.m), 0)))"
    ends = _running("transform(p, x -> x.n)", "{x} + {y}")
    placed = (f"transform(array({parts}), p -> filter(zip_with(p, {ends}, "
              "(x, e) -> IF(x.ok, named_struct('m', x.m, 'e', e), NULL)), x -> x IS NOT NULL))[0]")
    before = f"least({CONTEXT}, s.e - length(s.m))"
    near = (f"IF(substr({text}, s.e - length(s.m) - {before} + 1, {before}) RLIKE {_quoted(kind.near)}, 0.4D, 0D)"
            if kind.near else "0D")
    rows = (f"transform({placed}, s -> named_struct('start', s.e - length(s.m), 'rank', {rank}, 'end', s.e, "
            f"'kind', '{kind.name}', 'score', {kind.score}D + {near}))")
    return F.expr(f"IF({text} RLIKE {_quoted(kind.hint)}, filter({rows}, x -> x.score >= 0.5D), "
                  "CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string, score: double>>))")


def personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, name: str = "spans") -> DataFrame:
    """Add a column with the personal data of each text, in order of start.

    Each span is a struct of ``start``, ``rank`` (the kind's place in
    ``kinds``), ``end``, ``kind`` and ``score``. Spans of different kinds may
    overlap. A null or empty text has an empty array. All other columns and
    repeated rows stay; a column called ``name`` would be replaced.
    """
    source = f"coalesce(`{text}`, '')"
    found = F.array_sort(F.concat(*(_spans(k, i, source) for i, k in enumerate(kinds))))
    return docs.withColumn(name, found)


def _part(start: str, end: str) -> str:
    """The text between two positions, from the chunks ``h.c``."""
    first, last = (f"CAST({x} DIV {CHUNK} AS INT)" for x in (start, end))
    chunk = lambda i: f"coalesce(get(h.c, {i}), '')"
    return (f"IF({first} = {last}, substr({chunk(first)}, {start} % {CHUNK} + 1, {end} - {start}), "
            f"concat(substr({chunk(first)}, {start} % {CHUNK} + 1), array_join(slice(h.c, {first} + 2, greatest({last} - {first} - 1, 0)), ''), "
            f"substr({chunk(last)}, 1, {end} % {CHUNK})))")


def redact(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace personal data in ``text`` by the kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans, the first names the kind and all of them are
    covered. Null texts stay null, and columns of ``docs`` keep their order.
    """
    marked = personal_data(docs, text, kinds, "_spans")
    t = f"`{text}`"
    # Up to where the spans before each one reach; what begins inside them is covered already.
    reach = _running("transform(_spans, s -> s.end)", "greatest({x}, {y})")
    # A part of a long text is found by counting its characters from the start, so parts are taken from short chunks.
    chunks = f"regexp_extract_all({t}, '(?s).{{1,{CHUNK}}}', 0)"
    masked = F.expr(
        f"IF(size(_spans) = 0, {t}, transform(array(named_struct('r', {reach}, 'c', {chunks})), h -> concat(array_join(transform("
        "filter(transform(_spans, (s, i) -> named_struct('at', IF(i = 0, 0, get(h.r, i - 1)), 's', s)), x -> x.s.start >= x.at), "
        f"x -> concat({_part('x.at', 'x.s.start')}, '[', upper(x.s.kind), ']')), ''), "
        f"{_part('element_at(h.r, -1)', f'size(h.c) * {CHUNK}')}))[0])")
    return marked.withColumn(text, masked).drop("_spans")
