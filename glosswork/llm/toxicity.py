"""Toxicity scores from a small recurrent network.

A word's input is the sum of an embedding of the word and embeddings of its
character runs, so unseen forms of a known word are understood. Two gated
recurrent layers read each window of words, forwards and backwards; attention
pools their states into one score. Windows overlap, and a text's score is that
of its worst window. The network is trained in numpy on the Spark driver, on a
bounded sample of labelled texts, and then scores all texts in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosswork.llm.tokens import utf8

WINDOW = 48
STRIDE = 36
WORD_ROWS = 1 << 14
RUN_ROWS = 1 << 14
#: Lengths of the character runs, in bytes, counted with a mark before and after the word.
RUN_LENGTHS = (4, 6)
WIDTH = 16
STATE = 8
#: Labelled texts that training reads at most.
SAMPLE_ROWS = 4000
#: Steps of training, and windows in each.
TURNS = 500
BATCH = 64
THRESHOLD = 0.7

_KEEP_WORDS = 400_000
PART = 20_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the embedding table that make up each word, and where each word's begin.

    ASCII capitals count as small letters, and marks at a word's ends are cut off.
    """
    plain = [b"<" + (w.lower().strip(b".,;:!?\"'()[]*#$%&|-") or w) + b">" for w in words]
    size = np.array([len(w) for w in plain], np.int64)
    data = np.frombuffer(b"".join(plain), np.uint8).astype(np.uint64)
    first = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(words)), size)
    rows, owners = [], []
    h = np.zeros(len(data), np.uint64)
    whole = np.zeros(len(words), np.uint64)
    for k in range(max(RUN_LENGTHS)):
        n = len(data) - k
        if n <= 0:
            break
        h = (h[:n] ^ data[k:]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
        if k + 1 in RUN_LENGTHS:
            inside = np.flatnonzero(owner[:n] == owner[k:])
            rows.append(WORD_ROWS + (h[inside] % np.uint64(RUN_ROWS)).astype(np.int64))
            owners.append(owner[inside])
    # The whole word: its bytes, weighted by place.
    place = np.arange(len(data)) - first[owner]
    powers = np.cumprod(np.full(int(size.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    np.add.at(whole, owner, (data + np.uint64(1)) * powers[place])
    rows.append(((whole >> np.uint64(40)) % np.uint64(WORD_ROWS)).astype(np.int64))
    owners.append(np.arange(len(words)))
    rows, owners = np.concatenate(rows), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return rows[order], np.searchsorted(owners[order], np.arange(len(words)))


def many_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_features` for a whole vocabulary, a part at a time."""
    rows, first, done = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    for i in range(0, len(words), PART):
        r, f = word_features(words[i:i + PART])
        rows.append(r.astype(np.int32))
        first.append(f + done)
        done += len(r)
    return np.concatenate(rows), np.concatenate(first)


@dataclass
class Network:
    """Weights by name: ``table`` (embeddings), gates of both directions, attention and output."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        return Network({
            "table": (rng.standard_normal((WORD_ROWS + RUN_ROWS, WIDTH)) * 0.05).astype(np.float32),
            "in": np.stack([draw(WIDTH, 3 * STATE) for _ in range(2)]), "gate_bias": np.zeros((2, 3 * STATE), np.float32),
            "again": np.stack([draw(STATE, 3 * STATE) for _ in range(2)]), "look": draw(2 * STATE),
            "out": draw(2 * STATE), "bias": np.full(1, -1, np.float32)})


def embed(net: Network, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Inputs of words: the mean of their embeddings, scaled by the root of the number."""
    counts = np.diff(np.append(first, len(rows)))
    return np.add.reduceat(net.weights["table"][rows], first, axis=0) / np.sqrt(counts)[:, None].astype(np.float32)


def forward(net: Network, gates: np.ndarray, ids: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logit of each window.

    ``gates[d]`` has a row for each word: its share of the gates of direction
    ``d``. ``ids`` are the words of each window, by place first, and ``mask``
    tells where there is one. ``keep`` collects what training needs.
    """
    w, n = net.weights, STATE
    length, many = ids.shape
    states = np.zeros((length, 2 * n, many), np.float32)
    for d in range(2):
        h = np.zeros((n, many), np.float32)
        again = np.ascontiguousarray(w["again"][d].T)
        for t in range(length) if d == 0 else reversed(range(length)):
            x = np.ascontiguousarray(gates[d].take(ids[t], axis=0).T)
            a = again @ h
            zr = np.exp(-(x[:2 * n] + a[:2 * n]))
            zr += 1
            np.reciprocal(zr, out=zr)
            c = zr[n:] * a[2 * n:]
            c += x[2 * n:]
            np.tanh(c, out=c)
            z = zr[:n] * mask[t]
            if keep is not None:
                keep.append((d, t, h, z, zr[n:], c, a[2 * n:], zr[:n]))
            h = h + z * (c - h)
            states[t, d * n:(d + 1) * n] = h
    look = np.where(mask > 0, np.einsum("tnm,n->tm", states, w["look"]), np.float32(-1e9))
    share = np.exp(look - look.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tm,tnm->nm", share, states)
    if keep is not None:
        keep.append((states, share, pooled))
    return w["out"] @ pooled + w["bias"][0]


def word_gates(net: Network, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words' share of the gates of both directions, a part at a time."""
    w = net.weights
    out = np.empty((2, len(first), 3 * STATE), np.float32)
    ends = np.append(first, len(rows))
    for i in range(0, len(first), PART):
        j = min(i + PART, len(first))
        x = embed(net, rows[ends[i]:ends[j]], first[i:j] - ends[i])
        for d in range(2):
            out[d, i:j] = x @ w["in"][d] + w["gate_bias"][d]
    return out


def in_parts(net: Network, gates: np.ndarray, ids: np.ndarray, mask: np.ndarray, part: int = 1024) -> np.ndarray:
    """Logits of any number of windows, in parts that fit a processor's cache."""
    return np.concatenate([forward(net, gates, ids[:, i:i + part], mask[:, i:i + part]) for i in range(0, ids.shape[1], part)])


def gradients(net: Network, inputs: np.ndarray, ids: np.ndarray, mask: np.ndarray,
              keep: list, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights but the table's, and of the words' inputs; ``error`` is the loss's by logit.

    Every word of ``inputs`` occurs in ``ids``.
    """
    w, n = net.weights, STATE
    states, share, pooled = keep.pop()
    g = {k: np.zeros_like(v) for k, v in w.items() if k != "table"}
    g["out"], g["bias"][0] = pooled @ error, error.sum()
    d_pooled = w["out"][:, None] * error
    d_share = np.einsum("nm,tnm->tm", d_pooled, states)
    d_look = share * (d_share - (share * d_share).sum(axis=0))
    g["look"] = np.einsum("tm,tnm->n", d_look, states)
    d_states = share[:, None] * d_pooled + d_look[:, None] * w["look"][:, None]
    d_gates = np.zeros((2, len(ids), 3 * n, ids.shape[1]), np.float32)
    d_h, last = np.zeros((n, ids.shape[1]), np.float32), 1
    for d, t, h, z, r, c, a, z_raw in reversed(keep):
        if d != last:
            d_h, last = np.zeros_like(d_h), d
        d_h = d_h + d_states[t, d * n:(d + 1) * n]
        d_c = d_h * z * (1 - c * c)
        d_z = d_h * (c - h) * mask[t] * z_raw * (1 - z_raw)
        d_r = d_c * a * r * (1 - r)
        d_gates[d, t] = np.concatenate([d_z, d_r, d_c])
        d_a = np.concatenate([d_z, d_r, d_c * r])
        g["again"][d] += h @ d_a.T
        d_h = d_h * (1 - z) + w["again"][d] @ d_a
    order = np.argsort(ids, axis=None, kind="stable")
    start = np.searchsorted(ids.ravel()[order], np.arange(len(inputs)))
    d_inputs = np.zeros_like(inputs)
    for d in range(2):
        by_word = np.add.reduceat(d_gates[d].transpose(0, 2, 1).reshape(-1, 3 * n)[order], start, axis=0)
        g["in"][d], g["gate_bias"][d] = inputs.T @ by_word, by_word.sum(axis=0)
        d_inputs += by_word @ w["in"][d].T
    return g, d_inputs


def window_starts(n: int) -> range:
    """First words of the windows of a text with ``n`` words; every word lies in one, and an empty text has one."""
    return range(0, max(n - (WINDOW - STRIDE), 1), STRIDE)


class Reader:
    """Turns texts into windows of word numbers, and keeps the gates of the words seen."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.gates = np.zeros((2, 0, 3 * STATE), np.float32)

    def enrol(self, texts: list[list[bytes]]) -> list[bytes]:
        """Number the words not seen before, and return them."""
        new = [w for w in dict.fromkeys(w for t in texts for w in t) if w not in self.number and w] + [b""] * (b"" not in self.number)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        return new

    def learn(self, texts: list[list[bytes]]) -> None:
        if len(self.number) > _KEEP_WORDS:
            self.forget()
        if new := self.enrol(texts):
            self.gates = np.concatenate([self.gates, word_gates(self.net, *many_features(new))], axis=1)

    def windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers by place and window, the mask, and the text of each window."""
        number, none = self.number, self.number[b""]
        flat = np.fromiter((number[w] for t in texts for w in t), np.int64)
        flat = np.append(flat, none)
        first = np.cumsum([0, *map(len, texts)])
        starts = [np.array(window_starts(len(t))) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        at = np.concatenate(starts) + first[owner]
        place = at[None, :] + np.arange(WINDOW)[:, None]
        inside = place < first[owner + 1]
        mask = inside.astype(np.float32)
        mask[0] = 1
        return np.where(inside, flat[np.minimum(place, len(flat) - 1)], none), mask, owner

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Score of each text's worst window."""
        words = [t.split() if t else [] for t in texts]
        self.learn(words)
        ids, mask, owner = self.windows(words)
        logits = in_parts(self.net, self.gates, ids, mask)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, logits)
        return _sigmoid(worst)


def train(texts: list[bytes], labels: list[int], turns: int = TURNS, seed: int = 5, step: float = 0.01) -> Network:
    """Fit a network so that a toxic text has a toxic window and a clean text has none.

    In each round, a text teaches with its worst window so far, and clean texts
    with as many others. The number of ``turns`` does not depend on the sample.
    """
    rng = np.random.default_rng(seed)
    net = Network.fresh(seed)
    w = net.weights
    words = [t.split() for t in texts]
    toxic = np.array(labels) == 1
    weight = np.where(toxic, np.clip((~toxic).sum() / max(1, toxic.sum()) / 2, 1, 8), 1).astype(np.float32)
    reader = Reader(net)
    rows, first = many_features(reader.enrol(words))
    counts = np.diff(np.append(first, len(rows)))
    ids, mask, owner = reader.windows(words)
    del words, reader
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    turn = 0
    while turn < turns:
        # The first rounds know nothing yet and take windows by chance.
        rating = rng.random(ids.shape[1])
        if turn > turns // 8:
            rating = in_parts(net, word_gates(net, rows, first), ids, mask)
        by_text = np.lexsort((-rating, owner))
        worst = by_text[np.concatenate([[True], owner[by_text][1:] != owner[by_text][:-1]])]
        more = rng.permutation(np.flatnonzero(~toxic[owner]))[:len(worst)]
        chosen = rng.permutation(np.unique(np.concatenate([worst, more])))
        for lo in range(0, len(chosen), BATCH):
            part = chosen[lo:lo + BATCH]
            used, local = np.unique(ids[:, part], return_inverse=True)
            local = local.reshape(WINDOW, -1)
            own_counts = counts[used]
            own_first = np.cumsum(own_counts) - own_counts
            own_rows = rows[np.arange(own_counts.sum()) + np.repeat(first[used] - own_first, own_counts)]
            x = embed(net, own_rows, own_first)
            gates = np.stack([x @ w["in"][d] + w["gate_bias"][d] for d in range(2)])
            keep: list = []
            logits = forward(net, gates, local, mask[:, part], keep)
            error = ((_sigmoid(logits) - toxic[owner[part]]) * weight[owner[part]] / len(part)).astype(np.float32)
            g, d_x = gradients(net, x, local, mask[:, part], keep, error)
            turn += 1
            rate = step * min(1, turn / 20) * max(0.1, 1 - turn / turns)
            for k, v in g.items():
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.99 * square[k] + 0.01 * v * v
                w[k] -= rate * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-6)
            # Only the embeddings that were used move, each by its own past.
            order = np.argsort(own_rows, kind="stable")
            touched, start = np.unique(own_rows[order], return_index=True)
            share = d_x / np.sqrt(own_counts)[:, None].astype(np.float32)
            d_rows = np.add.reduceat(np.repeat(share, own_counts, axis=0)[order], start, axis=0)
            square["table"][touched] += d_rows * d_rows
            w["table"][touched] -= 5 * rate * d_rows / (np.sqrt(square["table"][touched]) + 1e-6)
    return net


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, key: str = "doc_id", text: str = "text",
        label: str = "toxic") -> Network:
    """Train on at most ``sample_rows`` labelled texts, chosen by a hash of their id.

    Toxic and clean texts are taken in equal parts as far as there are any.
    Rows without a label or text are left out. Without labelled rows the
    network stays as it began and rates all texts alike.
    """
    known = labels.select(F.col(key).alias("k"), F.col(label).alias("y")).where("y IN (0, 1) AND k IS NOT NULL").dropDuplicates(["k"])
    order = F.xxhash64(F.lit("sample"), "k")
    ids = (known.where("y = 1").orderBy(order, "k").limit(sample_rows // 3)
           .union(known.where("y = 0").orderBy(order, "k").limit(sample_rows - sample_rows // 3)))
    found = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t IS NOT NULL")
             .join(F.broadcast(ids), "k").select("k", "t", "y").orderBy("k", "t").toArrow())
    if not len(found):
        return Network.fresh()
    return train(utf8(found.column("t")), found.column("y").to_pylist())


def toxicity_scores(docs: DataFrame, net: Network, name: str = "score", text: str = "text") -> DataFrame:
    """Add a column with each text's score from 0 to 1; a column called ``name`` is replaced.

    All windows of the whole text are scored. A null, empty or blank text is
    scored as a window without words. Repeated rows and other columns stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net.weights)
    readers: dict[int, Reader] = {}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if 0 not in readers:
            readers[0] = Reader(Network(sent.value))
        values = utf8(texts)
        return pa.array(np.concatenate([readers[0].scores(values[i:i + 256]) for i in range(0, len(values), 256)] or [np.zeros(0)]))

    return docs.withColumn(name, score(F.col(text)))


def is_toxic(score: Column, threshold: float = THRESHOLD) -> Column:
    return score >= threshold
