"""Digest manifest, whitening and token packing."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from glosswork.llm import merkle, queries, whitening
from glosswork.llm.bidiagonal import right_singular
from glosswork.llm.token_ids import TokenIds, read_tokenizer
from glosswork.llm.window_packing import Packer, pack_windows


def sha(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """Root, and for each leaf its siblings on each level: those before it and those after."""
    steps, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for own, p in zip(steps, at):
            run = p // 16 * 16
            own.append((digests[run:p], digests[p + 1:run + 16]))
        digests = [sha(*digests[i:i + 16]) for i in range(0, len(digests), 16)]
        at = [p // 16 for p in at]
    return digests[0], steps


def plain_manifest(rows, columns):
    def leaf(r):
        return sha(*("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in columns))

    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        groups[r.source].append(leaf(r))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [plain_tree(groups[n]) for n in names]
    root, tops = plain_tree([t[0] for t in trees])
    out = []
    for name, (subroot, steps), top in zip(names, trees, tops):
        for digest, own in zip(groups[name], steps):
            out.append((name, digest, subroot, root, sha(*(d for step in own + top for side in step for d in side))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [300, 1, 16, 2], [1] * 18])
def test_manifest_matches_plain_trees(spark, sizes):
    rows = [(g * 1000 + i, None if g == 1 else f"é{g}", "A text" if i % 3 else None) for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    columns = ("doc_id", "source", "text")
    found = merkle.manifest(docs, columns).withColumn("p", merkle.proof_digest("proof")).withColumn("folded", merkle.fold("proof", "leaf")).collect()
    assert sorted(((r.source, r.leaf, r.subroot, r.root, r.p) for r in found), key=repr) == plain_manifest(docs.collect(), columns)
    assert all(r.folded == r.root for r in found)


def test_manifest_finds_changed_rows(docs):
    changed = docs.withColumn("copy", merkle.digest("doc_id", F.concat("text", F.when(F.col("doc_id") % 2 == 0, "x").otherwise(""))))
    found = merkle.manifest(changed, ("doc_id", "text"), keep=("copy",))
    folded = found.withColumn("same", merkle.fold("proof", "copy") == F.col("root"))
    want = {r.doc_id: r.text is None or r.doc_id % 2 == 1 for r in docs.collect()}
    assert {r.doc_id: r.same for r in folded.collect()} == want


def test_manifest_of_odd_tables(odd_docs, no_docs):
    found = merkle.manifest(odd_docs, ("doc_id", "text")).withColumn("p", merkle.proof_digest("proof")).collect()
    assert sorted(((r.source, r.leaf, r.subroot, r.root, r.p) for r in found), key=repr) == plain_manifest(odd_docs.collect(), ("doc_id", "text"))
    assert merkle.manifest(no_docs).count() == 0


def hard_matrices():
    rng = np.random.default_rng(2)
    q, p = np.linalg.qr(rng.standard_normal((90, 24)))[0], np.linalg.qr(rng.standard_normal((24, 24)))[0]
    yield rng.standard_normal((500, 24)) * 8
    yield rng.standard_normal((90, 24)) @ np.diag(10.0 ** -np.arange(0, 6, 0.25))
    yield q @ np.diag([3.0] * 12 + [1] * 12) @ p
    yield q @ p
    yield q @ np.diag(1 + 1e-9 * rng.standard_normal(24)) @ p
    yield rng.standard_normal((90, 7)) @ rng.standard_normal((7, 24))
    yield np.eye(24)[np.arange(240) % 24] - 1 / 24
    yield np.zeros((3, 5))
    yield rng.standard_normal((4, 1))


def test_singular_values_and_vectors():
    for x in hard_matrices():
        r = np.linalg.qr(np.vstack([x, np.zeros((x.shape[1], x.shape[1]))]), mode="r")
        values, vectors = right_singular(r, 99)
        want = np.linalg.svd(x, compute_uv=False) ** 2
        assert np.abs(values[:len(want)] - want).max() <= 1e-13 * max(want[0], 1)
        assert vectors.shape[1] == np.linalg.matrix_rank(x)
        assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max(initial=0) < 1e-11
        assert np.abs(x.T @ (x @ vectors) - vectors * values[:vectors.shape[1]]).max(initial=0) <= 1e-12 * max(want[0], 1)


@pytest.mark.parametrize("kind", ["double", "long"])
def test_whitened_vectors_have_no_correlation(spark, kind):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((900, 6)) @ rng.standard_normal((6, 6)) * 50) + 10**6
    rows = [(i, v) for i, v in enumerate(x.astype(int if kind == "long" else float).tolist())]
    rows += [(1000, None), (1001, []), (1002, x[0, :2].astype(int if kind == "long" else float).tolist()), (1003, [None] * 6)]
    rows += [(1004, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0])] if kind == "double" else []
    # Many partitions need more than one round of merging.
    table = spark.createDataFrame(rows, f"vec_id long, v array<{kind}>").repartition(70)
    model = whitening.fit(table, "v", 4)
    found = {r.vec_id: r.whitened for r in whitening.whiten(table, model, "v").collect()}
    assert sorted(found) == list(range(900)) and model.n == 900 and model.sums == x.sum(0).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i] for i in range(900)])
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-8
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum()) and model.identity_error < 1e-10


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0])] * 3, "vec_id long, v array<double>")
    model = whitening.fit(same, "v")
    assert [r.whitened for r in whitening.whiten(same, model, "v").collect()] == [[]] * 3
    none = same.limit(0)
    assert whitening.fit(none, "v") is None and whitening.whiten(none, None, "v").count() == 0


def test_whitened_embeddings_are_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    x = {i: [int(np.floor(np.float64(c) * 64)) + 10**6 for c in v] for i, v in rows.items() if v and all(np.isfinite(v))}
    sums, n = [sum(c) for c in zip(*x.values())], len(x)
    found = queries.whitened_embeddings(spark, folder).collect()
    assert len(found) == 32 * n
    assert all(r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums)) for r in found)


def checked_pieces(pieces, ids, capacity):
    """Every id lies in one piece, and every sequence is gapless and needs no padding."""
    documents, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
    assert set(documents) == set(ids)
    for i, parts in documents.items():
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        assert np.frombuffer(b"".join(p.tokens for p in parts), "<u4").tolist() == ids[i]
        assert all(p.doc_tokens == len(ids[i]) and p.length * 4 == len(p.tokens) > 0 for p in parts)
    for parts in windows.values():
        parts.sort(key=lambda p: p.offset)
        length = sum(p.length for p in parts)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        assert length == capacity or length < capacity and length & (length - 1) == 0


@pytest.mark.parametrize("open_tokens", [1 << 24, 300])
def test_token_windows_hold_every_token_once(spark, docs, no_docs, odd_docs, open_tokens):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(read_tokenizer())
    ids = {r.doc_id: whole.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    checked_pieces(pack_windows(docs, capacity=100, open_tokens=open_tokens).collect(), ids, 100)
    assert pack_windows(no_docs).count() == 0
    assert pack_windows(odd_docs).where("start = 0").count() == 7


def test_words_encode_like_whole_texts(texts):
    from tokenizers import Tokenizer

    hard = ["It's a T'EST\x1c\x1dfoo\x85bar  q é ́x ΣΑΣ ΑΣ's İI 123", "<|endoftext|> x<|startoftext|>y", "\x00　z a‍b ..)", "'s 't x's's"]
    hard += [t for t in texts if t is not None]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        contents = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
        encoder, whole = TokenIds(contents, memory_words=50), Tokenizer.from_str(contents)
        assert encoder.by_word == name.startswith("word")
        for _ in range(2):
            found = encoder.encode([None, *(t.encode() for t in hard)])
            assert [f.tolist() for f in found] == [[], *(e.ids for e in whole.encode_batch(hard, add_special_tokens=False))]


def test_level_keeps_the_sum_of_squares_smallest():
    rng = np.random.default_rng(4)
    packer = Packer(20)
    for i in range(400):
        size = int(rng.integers(1, 20))
        counts = packer.counts.copy()

        def after(level):
            changed = np.append(counts, 0)
            changed[level] -= level > 0
            changed[level + size] += 1
            return (changed[1:20] ** 2).sum()

        possible = [h for h in range(21 - size) if h == 0 or counts[h]]
        assert after(packer.level_for(size)) == min(map(after, possible))
        list(packer.add(i, np.zeros(size, np.uint32)))


def test_token_windows_have_checksums(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    encoder = TokenIds(read_tokenizer())
    found = queries.token_windows(spark, folder).collect()
    for r in found:
        ids = [*encoder.encode([(texts[r.doc_id] or "").encode()])[0].tolist(), 2]
        assert r.ids_crc32 == crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) and r.doc_tokens == len(ids)
    assert {r.doc_id for r in found} == set(texts)
