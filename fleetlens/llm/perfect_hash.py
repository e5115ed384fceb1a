"""Minimal perfect hashes that know their keys, built in shards of bounded size."""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEYS_PER_BUCKET = 3
TRIES = 512


def _digests(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each key."""
    joined = b"".join(hashlib.blake2b(key, digest_size=16).digest() for key in keys)
    both = np.frombuffer(joined, dtype="<u8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _slots(first: np.ndarray, second: np.ndarray, seed: np.ndarray, size: np.ndarray) -> np.ndarray:
    mixed = second + seed.astype(np.uint64) * (first | np.uint64(1))
    return ((mixed ^ (mixed >> np.uint64(32))) % size).astype(np.int64)


def build_shard(keys: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Seeds of a minimal perfect hash, and the different ``keys`` in the order of their slots.

    Keys fall into small buckets. From the fullest on, each bucket takes the first seed that
    sends its keys to free slots, so n keys fill exactly n slots.
    """
    size = len(keys)
    first, second = _digests(keys)
    buckets = -(-size // KEYS_PER_BUCKET)
    bucket = (first % np.uint64(buckets)).astype(np.int64)
    members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
    seeds = np.zeros(buckets, dtype=np.uint32)
    owner = np.full(size, -1, dtype=np.int64)
    for one in sorted(range(buckets), key=lambda b: -len(members[b])):
        mine = members[one]
        if not len(mine):
            break
        start = 0
        while True:
            tried = np.arange(start, start + TRIES, dtype=np.uint64)[:, None]
            slots = _slots(first[mine], second[mine], tried, np.uint64(size))
            apart = np.sort(slots, axis=1)
            free = (owner[slots] < 0).all(axis=1) & (apart[:, 1:] != apart[:, :-1]).all(axis=1)
            if free.any():
                break
            start += TRIES
        hit = int(free.argmax())
        seeds[one] = start + hit
        owner[slots[hit]] = mine
    return seeds, [keys[i] for i in owner.tolist()]


def shard_of(key: bytes, shards: int) -> int:
    """The shard of a key; ``crc32(key) % shards`` in SQL."""
    return zlib.crc32(key) % shards


@dataclass
class PerfectHash:
    """Some shards of a key set, laid one after the other.

    ``number`` gives each slot's number in the whole set. A key that is not stored is never
    taken for one that is: the key in its slot is compared.
    """

    shards: int
    first_seed: np.ndarray  # by shard; one more entry than shards
    first_slot: np.ndarray
    seeds: np.ndarray
    keys: pa.Array
    number: np.ndarray

    @classmethod
    def of(cls, shards: int, parts: dict[int, tuple[np.ndarray, list[bytes]]]) -> PerfectHash:
        """Join the shards at hand; the others count as empty."""
        none = (np.empty(0, dtype=np.uint32), [])
        found = [parts.get(i, none) for i in range(shards)]
        return cls(
            shards,
            np.cumsum([0, *[len(seeds) for seeds, _ in found]]),
            np.cumsum([0, *[len(keys) for _, keys in found]]),
            np.concatenate([seeds for seeds, _ in found]),
            pa.array([key for _, keys in found for key in keys], pa.binary()),
            np.concatenate([(i << 32) + np.arange(len(keys)) for i, (_, keys) in enumerate(found)]),
        )

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each key, -1 for keys that are not stored."""
        found = np.full(len(keys), -1, dtype=np.int64)
        shard = np.array([shard_of(key, self.shards) for key in keys], dtype=np.int64)
        size = (self.first_slot[shard + 1] - self.first_slot[shard]).astype(np.uint64)
        there = np.flatnonzero(size)
        if len(there):
            shard, size = shard[there], size[there]
            first, second = (half[there] for half in _digests(keys))
            buckets = (self.first_seed[shard + 1] - self.first_seed[shard]).astype(np.uint64)
            seed = self.seeds[self.first_seed[shard] + (first % buckets).astype(np.int64)]
            slots = self.first_slot[shard] + _slots(first, second, seed, size)
            same = pc.equal(self.keys.take(pa.array(slots)), pa.array(keys, pa.binary()).take(pa.array(there)))
            same = same.to_numpy(zero_copy_only=False)
            found[there[same]] = slots[same]
        return found
