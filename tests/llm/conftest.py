"""Small document tables with the odd rows that every operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_texts(seed: int = 1) -> list[str | None]:
    """Invented prose with copies, near copies, shared passages and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abdeilnorstu", k=rng.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(30)
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    texts += [f"{prose(15)}\n{passage} {prose(12)}" for _ in range(10)]
    long = prose(300)
    texts += [long] * 6 + [long.replace(" ", "  ", 3), long.upper(), long + " end", prose(5) + "\t" + passage]
    texts += [None, "", " \n\t", "one", "one two", "é ü 𝒳 \u00a0x", "a " * 2500, prose(3000), "ab" * 3000]
    return texts


@pytest.fixture(scope="session")
def texts():
    return make_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i * 3 + 1, t, None, None if i % 11 == 0 else "big" if i % 3 else f"s{i % 5}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """Null ids, repeated ids, repeated rows, and columns named like the operators' own."""
    rows = [(None, "no id here"), (None, None), (5, "first"), (5, "second"), (5, "second"), (7, texts[70]), (7, texts[70])]
    names = ("_score", "score", "row_key", "fingerprint", "size", "taken", "spans_", "block", "shard", "target", "words")
    return spark.createDataFrame([(i, t, None, None, None, *range(len(names))) for i, t in rows],
                                 SCHEMA + "".join(f", {n} long" for n in names))
