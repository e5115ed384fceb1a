"""Word n-gram sets of many texts at a time, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BATCH_BYTES = 900_000
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_known_powers: list[np.ndarray] = []


def power_arrays(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if not _known_powers or len(_known_powers[0]) < n:
        n = 1 << max(n.bit_length(), 10)
        _known_powers[:] = [_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)]
    return _known_powers[0], _known_powers[1]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of UTF-8 ``data``; A-Z count as a-z.

    Words are split at space, tab, line feed, vertical tab, form feed and carriage
    return.
    """
    code = np.frombuffer(data.translate(_LOWER), dtype=np.uint8)
    up, down = power_arrays(len(code) + 1)
    white = _WHITE[code]
    edge = np.diff(np.concatenate([[True], white, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.zeros(len(code) + 1, dtype=np.uint64)
    np.cumsum(_CODES[code] * up[: len(code)], out=total[1:])
    return starts, mixed((total[ends] - total[starts]) * down[starts])


def ngram_hashes(texts: list[str], n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the first text, hashes and their owners) batch by batch.

    Yields ``first, last, hashes, owners``; a text of fewer than ``n`` words gives one
    hash of all its words, a text without words none. Repeats are included.
    """
    first = 0
    while first < len(texts):
        last, size, parts = first, 0, []
        while last < len(texts) and (size < BATCH_BYTES or last == first):
            parts.append(texts[last].encode("utf-8"))
            size += len(parts[-1]) + 1
            last += 1
        starts, words = word_hashes(b"\n".join(parts))
        borders = np.cumsum([0] + [len(p) + 1 for p in parts])
        upto = np.searchsorted(starts, borders)
        count = np.diff(upto)
        grams = np.zeros(len(words), dtype=np.uint64)
        for k in range(n):  # the words beyond a short text's end count as nothing
            own = words if k == 0 else np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))
            if k and (count < n).any():
                left = np.repeat(upto[1:], count) - np.arange(len(words))
                own = np.where(left > k, own, np.uint64(0))
            grams = grams * np.uint64(_BASE) + own
        keep = np.repeat(upto[1:] - np.minimum(n - 1, np.maximum(count - 1, 0)), count) > np.arange(
            len(words)
        )
        owners = np.repeat(np.arange(last - first), count)
        yield first, last, mixed(grams[keep]), owners[keep]
        first = last


def ngram_sets(texts: list[str], n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted."""
    for first, last, grams, owners in ngram_hashes(texts, n):
        for part in np.split(grams, np.searchsorted(owners, np.arange(1, last - first))):
            yield np.unique(part)
