"""Source mix, packing, toxicity and the pipeline."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glosswork.llm import mixing, packing, toxicity


def plain_targets(sizes, budget=1.5, passes=2, weights=(5, 2, 1)):
    """Share out the budget by weight, again and again, among sources below their limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = {}, budget * sum(sizes.values())
    open_ = set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > passes * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = passes * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(docs, odd_docs, no_docs, monkeypatch):
    rows = {r.doc_id: (r.source, len((r.text or "").encode().split())) for r in docs.collect()}
    sizes = defaultdict(int)
    for s, n in rows.values():
        sizes[s] += n
    target = plain_targets(sizes)
    found = mixing.mix(docs).collect()
    taken = defaultdict(int)
    for r in found:
        source, size = rows[r.doc_id]
        assert r.size == size and r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 2 * size
        taken[source] += r.taken
    assert len(found) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    monkeypatch.setattr(mixing, "RUN_ROWS", 7)
    split = mixing.mix(docs).collect()
    assert {r.doc_id: r.taken for r in split} == {r.doc_id: r.taken for r in found}
    assert mixing.mix(odd_docs).count() == 7 and mixing.mix(no_docs).count() == 0


def test_mixed_documents_repeat_as_often_as_taken(docs, no_docs):
    passes = {r.doc_id: 1 if not r.size else int(r.taken / r.size + 0.5) for r in mixing.mix(docs).collect()}
    found = mixing.mixed_documents(docs)
    counts = {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in passes.items() if n} and found.columns == docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def plain_best_fit(sizes, sources, groups, capacity):
    bins = []
    out = {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, b) for b, (room, held) in enumerate(bins) if room >= sizes[i] and room > 0 and not any(
            (sources[i] is not None and sources[i] == sources[j]) or (groups[i] is not None and groups[i] == groups[j]) for j in held)]
        if fits:
            b = min(fits)[1]
        else:
            b = len(bins)
            bins.append([capacity, []])
        bins[b][0] -= sizes[i]
        bins[b][1].append(i)
        out[i] = b
    return [out[i] for i in range(len(sizes))]


def test_best_fit_matches_a_full_search():
    rng = random.Random(3)
    for _ in range(20):
        n = rng.randint(0, 60)
        sizes = [rng.randint(0, 20) for _ in range(n)]
        sources = [rng.choice([None, "a", "b", "c", "d"]) for _ in range(n)]
        groups = [rng.choice([None, *range(10)]) for _ in range(n)]
        assert packing.best_fit(sizes, sources, groups, 20) == plain_best_fit(sizes, sources, groups, 20)


def test_packing_places_every_word_once(docs, odd_docs, no_docs):
    rows = {r.doc_id: r for r in docs.collect()}
    placed = packing.pack_documents(docs, capacity=256, shard_rows=40).collect()
    parts, bins = defaultdict(list), defaultdict(list)
    for p in placed:
        parts[p.doc_id].append((p.start, p.size))
        bins[p.shard, p.bin].append(p)
    for i, r in rows.items():
        at = 0
        for start, size in sorted(parts[i]):
            assert start == at
            at += size
        assert at == len((r.text or "").encode().split())
    for held in bins.values():
        assert sum(p.size for p in held) <= 256
        sources = [rows[p.doc_id].source for p in held if rows[p.doc_id].source]
        assert len(sources) == len(set(sources))
    assert len({p.shard for p in placed}) > 1
    assert packing.pack_documents(odd_docs).count() == 7 and packing.pack_documents(no_docs).count() == 0


def test_parts_carry_their_text(spark, docs, odd_docs, no_docs):
    placed = packing.with_texts(packing.pack_documents(docs, capacity=100, shard_rows=40), docs, capacity=100).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in placed:
        assert len(p.text.encode().split()) == p.size
        whole[p.doc_id].append((p.part, p.text))
        sequences[p.shard, p.bin].append((p.place, p.size))
    # The parts of a document are its text, white space included, and a sequence has no gaps.
    assert {i: "".join(t for _, t in sorted(parts)) for i, parts in whole.items()} == {r.doc_id: r.text or "" for r in docs.collect()}
    for parts in sequences.values():
        at = 0
        for place, size in sorted(parts):
            assert place == at
            at += size
    assert packing.with_texts(packing.pack_documents(odd_docs), odd_docs).count() == 7
    assert packing.with_texts(packing.pack_documents(no_docs), no_docs).count() == 0


def test_near_copies_from_different_sources_lie_apart(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilnorstuéü", k=6)) for _ in range(400)]
    near = [w if i % 40 else "other" for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(near), " ".join(words).upper(), " ".join(reversed(words))]
    table = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    bins = {r.doc_id: r.bin for r in packing.pack_documents(table).collect()}
    assert len({bins[0], bins[1], bins[2]}) == 3 and bins[3] in (bins[0], bins[1], bins[2])


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts for the test; the toxic ones hold forms of two invented insults."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abdeilnorstu", k=rng.randint(2, 7))) for _ in range(300)]
    texts, toxic = [], []
    for i in range(500):
        words = rng.choices(vocabulary, k=rng.randint(5, 150))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 30):
                words[rng.randrange(len(words))] = rng.choice(["Grumpf", "wozzle"]) + rng.choice(["", "er", "ing", "ish."])
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    return texts, toxic


@pytest.fixture(scope="module")
def net(labelled):
    texts, toxic = labelled
    return toxicity.train([t.encode() for t in texts[:350]], toxic[:350])


def test_held_out_toxicity(spark, labelled, net):
    texts, toxic = labelled
    table = spark.createDataFrame(list(enumerate(texts[350:])), "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, net).collect()}
    assert np.mean([(found[i] >= toxicity.THRESHOLD) == y for i, y in enumerate(toxic[350:])]) > 0.95


def test_every_word_is_scored_in_overlapping_windows(net):
    for n in range(300):
        starts = toxicity.window_starts(n)
        assert set(range(n)) <= {s + k for s in starts for k in range(toxicity.WINDOW)}
        assert all(s < max(n, 1) for s in starts)
    clean = b"lo " * 3000
    low, high = toxicity.Reader(net).scores([clean, clean + b"wozzle wozzleish Grumpfing wozzle"])
    assert low < high


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = toxicity.Network({k: v.astype(np.float64) for k, v in toxicity.Network.fresh().weights.items()})
    w = net.weights
    x = rng.standard_normal((6, toxicity.WIDTH))
    ids = np.concatenate([np.arange(6), rng.integers(0, 6, 9)]).reshape(5, 3)
    mask = np.ones((5, 3))
    mask[3:, 1] = 0
    y = np.array([1, 0, 1])

    def loss(keep=None):
        gates = np.stack([x @ w["in"][d] + w["gate_bias"][d] for d in range(2)])
        logits = toxicity.forward(net, gates, ids, mask, keep)
        return np.sum(np.log1p(np.exp(logits)) - y * logits), logits

    keep: list = []
    _, logits = loss(keep)
    g, d_x = toxicity.gradients(net, x, ids, mask, keep, 1 / (1 + np.exp(-logits)) - y)
    for value, slope in [*((w[k], g[k]) for k in g), (x, d_x)]:
        for at in {tuple(rng.integers(0, n) for n in value.shape) for _ in range(6)}:
            kept, value[at] = value[at], value[at] + 1e-2
            up = loss()[0]
            value[at] = kept - 1e-2
            down = loss()[0]
            value[at] = kept
            assert (up - down) / 2e-2 == pytest.approx(slope[at], rel=0.05, abs=2e-3)


def test_odd_texts_get_a_score(odd_docs, no_docs, docs, net):
    assert odd_docs.count() == toxicity.toxicity_scores(odd_docs, net).where("score BETWEEN 0 AND 1").count()
    assert toxicity.toxicity_scores(no_docs, net).count() == 0
    assert toxicity.toxicity_scores(docs, net).where("score IS NULL").count() == 0


def test_pipeline_keeps_clean_documents(spark, labelled, tmp_path):
    texts, toxic = labelled
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)] + [(900, texts[1], "en", "a", 1), (901, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, y) for i, y in enumerate(toxic[:400])], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept.append({r.doc_id for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {i for i, y in enumerate(toxic) if not y}
    assert len(clean - kept[0]) <= 8 and len(kept[0] - clean - {900, 901}) <= 8
    assert 900 in kept[0] and kept[1] == kept[0] - {900} == kept[2]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.text for r in packed.where("doc_id = 1").collect()} <= {texts[1]}
    assert packed.where(F.col("size") > packing.CAPACITY).count() == 0 and packed.count() > 300
