"""Fingerprints, near-duplicate groups and repeated passages against plain definitions."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from glosswork.llm import components, repeats, simhash, winnow

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_simhash(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, ids, radius):
    group = list(range(len(prints)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                group[b] = a
    least = defaultdict(lambda: 1 << 62)
    for i, d in enumerate(ids):
        least[find(i)] = min(least[find(i)], d)
    return [least[find(i)] for i in range(len(prints))]


def test_near_duplicates_match_all_pairs(docs):
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    prints = [plain_simhash(t) for _, t in rows]
    groups = plain_groups(prints, [i for i, _ in rows], 2)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, g) for (i, _), p, g in zip(rows, prints, groups)}
    assert len(set(groups)) < len(groups) - 8


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_links_in_large_files_match_all_pairs(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (700, 4), dtype=np.uint64), axis=1)
    prints = np.unique(centres[rng.integers(0, 5, 700)] ^ flips)
    rng.shuffle(prints)
    files = np.sort(rng.integers(0, 3, len(prints)))
    a, b = simhash.group_links(files, prints, radius)
    for f in range(3):
        own = [int(x) for x in prints[files == f]]
        want = plain_groups(own, list(range(len(own))), radius)
        place = {x: i for i, x in enumerate(own)}
        group = list(range(len(own)))
        for x, y in zip(a.tolist(), b.tolist()):
            if x in place and y in place:
                group[place[x]] = place[y]
        assert group == want


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 65, 130])
def test_bit_planes_hold_the_fingerprints(n):
    prints = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
    planes = simhash._planes(prints)
    assert planes.shape == (64, -(-n // 64))
    for i, p in enumerate(prints.tolist()):
        assert sum((int(planes[b, i >> 6]) >> (i & 63) & 1) << b for b in range(64)) == p


def test_links_are_found_over_all_files(spark):
    rng = np.random.default_rng(0)
    base = int(rng.integers(0, 1 << 62))
    prints = sorted({base, *(base ^ 1 << i ^ 1 << j for i in range(0, 64, 7) for j in range(0, 64, 5))})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2)
    assert {r.root for r in components.connected_components(links).collect()} == {min(signed)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(3, 3), (50, 40), (40, 50)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 30)} | {40: 40, 50: 40}


def test_one_document_of_each_group_stays(docs, odd_docs, no_docs):
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in simhash.drop_near_duplicates(odd_docs).collect() if r.doc_id == 5) == ["first", "second"]
    assert simhash.drop_near_duplicates(odd_docs).count() == 5
    assert simhash.drop_near_duplicates(no_docs).count() == simhash.near_duplicates(no_docs).count() == 0


def plain_repeats(rows, window):
    seen, out = set(), {}
    for i, t in sorted(rows):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            run = tuple(words[s:s + window])
            if run in seen:
                gone[s:s + window] = [True] * window
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[i] = (len(words), sum(gone), kept)
    return out


@pytest.mark.parametrize("block_bytes", [1 << 24, 3000])
def test_repeats_match_a_set_of_windows(docs, block_bytes):
    want = plain_repeats([(r.doc_id, r.text) for r in docs.collect()], 20)
    found = repeats.remove_repeats(docs, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want
    assert sum(n > 0 for _, n, _ in want.values()) > 15
    assert all(sum(f.words for f in r.factors) == r.n_removed for r in found)


def test_repeats_in_odd_tables(odd_docs, no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0
    found = repeats.remove_repeats(odd_docs, digest=True).collect()
    assert len(found) == 7
    assert sorted(r.n_removed for r in found)[-2:][0] == 0 and max(r.n_removed for r in found) > 20


def plain_winnow(text, gram, window):
    codes = np.array([ord(c) for c in text], np.uint32)
    hashes = winnow.gram_hashes(codes, gram).tolist() if len(codes) else []
    chosen = set()
    for s in range(max(len(hashes) - window + 1, min(1, len(hashes)))):
        part = hashes[s:s + window]
        chosen.add(s + max(i for i, h in enumerate(part) if h == min(part)))
    return [hashes[i] for i in sorted(chosen)], sorted(chosen)


def test_winnowing_chooses_rightmost_least_hashes(texts):
    for t in texts:
        hashes, positions = winnow.winnow(t, 5, 8)
        assert (hashes.tolist(), positions.tolist()) == plain_winnow(t or "", 5, 8)


def test_shared_passages_share_a_hash():
    passage = "x".join(str(i * i) for i in range(40))[:winnow.GRAM + winnow.WINDOW - 1]
    a, b = winnow.winnow("abc" * 20 + passage + "de" * 30)[0], winnow.winnow("uv" * 31 + passage)[0]
    assert set(a.tolist()) & set(b.tolist())


def test_equal_runs_have_equal_hashes_anywhere():
    codes = np.frombuffer("hello wide world, hello wide world".encode("utf-32-le"), np.uint32)
    h = winnow.gram_hashes(codes, 12)
    assert h[0] == h[18] and len(set(h.tolist())) == len(h) - 5


def test_texts_are_compared_in_their_rows(spark):
    rows = [(1, "abc " * 40, "abc " * 40, "xyz " * 40), (2, None, "", None), (3, "a", "", "a")]
    table = spark.createDataFrame(rows, "n long, text string, same string, other string")
    found = winnow.compare_fingerprints(table, "text", ("same", "other"))
    assert found.columns[:2] == ["n", "fingerprint"]
    assert sorted((r.n, r.near_same, r.near_other) for r in found.collect()) == [(1, 1.0, 0.0), (2, 1.0, 1.0), (3, 0.0, 1.0)]
    assert all((r.fingerprint == r.same_fingerprint) == (r.near_same == 1) for r in found.collect())


def test_document_fingerprints_keep_positions(docs):
    for r in winnow.document_fingerprints(docs).collect():
        assert len(r.hashes) == len(r.positions) and r.positions == sorted(r.positions)


def test_windows_that_share_a_hash_stay_apart():
    hashes, checks = np.array([5, 9, 5, 5, 9, 5], np.uint64), np.array([1, 3, 2, 1, 3, 2], np.uint32)
    order, new = repeats.in_order(hashes, checks)
    assert sorted(order[new]) == [0, 1, 2]
    order, new = repeats.in_order(hashes, np.zeros(6, np.uint32))
    assert sorted(order[new]) == [0, 1]
