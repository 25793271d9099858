"""Quality rules with a ledger of what failed.

Each rule is evaluated once per document. The ledger keeps the measurements
and one bit for each failed rule. Policies, which name the rules that count,
are applied to the bits afterwards, so a new policy or an ablation needs no
second pass over the texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosswork.llm.tokens import Runs, in_slices, utf8

#: Measurements of a text, in the order of the ledger's columns.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters",
            "n_marked_words", "n_lone_bars")

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))
_CONTINUED = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(65, 91))
_NOT_CAPITALS = bytes(set(range(256)) - set(_CAPITALS))
_NOT_LETTERS = bytes(set(range(256)) - set(_CAPITALS) - set(range(97, 123)))
_ASCII = bytes(range(128))
_MARKS = tuple(m * 2 for m in (b"!", b"?", b"#", b"*", b"$", b"%", b"&"))


@dataclass(frozen=True)
class Rule:
    """A named SQL condition on the measurements; a text that meets it fails the rule."""

    name: str
    fails: str


#: A rule's place is its bit in the ledger: add rules at the end only.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("mostly_capitals", "2 * n_capitals > n_letters AND n_letters > 0"),
    Rule("marked_words", "10 * n_marked_words > 3 * n_words"),
    Rule("table_debris", "10 * n_lone_bars > n_words"),
    Rule("repeated_lines", "n_dup_lines > 10 AND 100 * n_repeat_words > 30 * n_words"),
    Rule("odd_word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)"),
)

#: Rules that count, by the policy's version.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(r.name for r in RULES),
}


def letters(text: bytes) -> tuple[int, int]:
    """Number of capitals and of letters in a UTF-8 text, in all scripts."""
    capitals, all_ = len(text.translate(None, _NOT_CAPITALS)), len(text.translate(None, _NOT_LETTERS))
    for c, n in Counter(text.translate(None, _ASCII).decode("utf-8", "ignore")).items():
        if c.isalpha():
            all_ += n
            capitals += n * c.isupper()
    return capitals, all_


def measure(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``MEASURES`` for each text."""
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    for lo, hi in in_slices(texts):
        runs = Runs(texts[lo:hi])
        first, hashes = runs.windows(3)
        text_of = np.searchsorted(runs.first, first, side="right")
        keys = hashes ^ (text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        depth = np.zeros(runs.first[-1] + 1, np.int64)
        for k in range(3):
            depth[first[again] + k] = 1
        repeated = np.concatenate([[0], np.cumsum(depth)])
        for i, t in enumerate(texts[lo:hi]):
            if not t:
                continue
            a, b = runs.first[i], runs.first[i + 1]
            words = t.split()
            lines = [x for x in t.split(b"\n") if x.strip()]
            out[lo + i] = (b - a, len(b"".join(words).translate(None, _CONTINUED)),
                           len(t.translate(None, _NOT_SYMBOLS)), len(lines) - len(set(lines)), repeated[b] - repeated[a],
                           *letters(t), sum(w.endswith(_MARKS) for w in words), words.count(b"|"))
    return out


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failed``, a bit for each failed rule.

    A null or empty text has no words and fails the rules on length. Repeated
    rows stay, and columns other than key and text are not looked at.
    """
    def scan(batches):
        for b in batches:
            found = measure(utf8(b.column("text")))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array(found[:, i]) for i in range(len(MEASURES)))],
                                             ["doc_id", *MEASURES])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    measured = rows.mapInArrow(scan, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = " + ".join(f"IF({r.fails}, {1 << i}L, 0L)" for i, r in enumerate(rules))
    return measured.withColumn("failed", F.expr(bits))


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy counts."""
    return sum(1 << i for i, r in enumerate(rules) if r.name in POLICIES[policy])


def fails(policy: str, failed: Column | str = "failed", rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a document fails under a policy; ``rules`` are those the ledger was made with."""
    bits = F.col(failed) if isinstance(failed, str) else failed
    return bits.bitwiseAND(F.lit(policy_mask(policy, rules))) != 0


def ablation(ledger: DataFrame, policy: str = "v1", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else.

    The second number is what leaving the rule out would bring back.
    """
    counted = F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules)))
    chosen = [(i, r) for i, r in enumerate(rules) if r.name in POLICIES[policy]]
    sums = ledger.agg(*(F.count_if(counted.bitwiseAND(F.lit(1 << i)) != 0).alias(f"f{i}") for i, _ in chosen),
                      *(F.count_if(counted == 1 << i).alias(f"o{i}") for i, _ in chosen))
    return sums.select(F.inline(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.col(f"f{i}").alias("failed"),
                                                   F.col(f"o{i}").alias("failed_alone")) for i, r in chosen))))
