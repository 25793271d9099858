"""Words of many texts at once, and 64-bit hashes of any run of them.

A word is a run of characters other than the six ASCII white-space
characters, which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHECK_BASE = 0xD1342543DE82EF95
_CHECK_CODES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Runs:
    """The words of several texts in one buffer, one space between them.

    ``starts`` and ``ends`` are the words' byte offsets; the words of text
    ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: list[bytes | None]):
        words = [t.split() if t else [] for t in texts]
        self.first = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        self.data = np.frombuffer(b" ".join([b" ".join(w) for w in words if w]), np.uint8)
        gaps = np.flatnonzero(self.data == 32)
        some = self.first[-1] > 0
        self.starts = np.concatenate([[0], gaps + 1]) if some else gaps
        self.ends = np.concatenate([gaps, [len(self.data)]]) if some else gaps

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``n`` words inside one text."""
        counts = np.diff(self.first)
        valid = np.ones(self.first[-1], bool)
        # The last n - 1 words of a text start no window.
        for back in range(1, n):
            valid[(self.first[1:] - back)[counts >= back]] = False
        at = np.flatnonzero(valid)
        return at, self._hashes(at, n, _BASE, _CODES)

    def checks(self, at: np.ndarray, n: int) -> np.ndarray:
        """32 further bits for each run of ``n`` words from ``at``, independent of its hash."""
        return (self._hashes(at, n, _CHECK_BASE, _CHECK_CODES) >> np.uint64(32)).astype(np.uint32)

    def _hashes(self, at: np.ndarray, n: int, base: int, codes: np.ndarray) -> np.ndarray:
        if not len(at):
            return np.zeros(0, np.uint64)
        size = len(self.data) + 1
        total = np.zeros(size, np.uint64)
        np.cumsum(codes[self.data] * _powers(base, size)[:-1], out=total[1:])
        s, e = self.starts[at], self.ends[at + n - 1]
        return mix((total[e] - total[s]) * _powers(pow(base, -1, 1 << 64), size)[s])


def in_slices(texts: list[bytes | None], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``size`` bytes; a text is never cut."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t or b"")
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def utf8(column) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    if isinstance(column, pa.ChunkedArray):
        return [t for chunk in column.chunks for t in utf8(chunk)]
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def whole_groups(batches, key: str) -> Iterator[pa.Table]:
    """Join Arrow batches sorted by an integer ``key`` so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)] if cut else held)
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
