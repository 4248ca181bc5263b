"""A minimal perfect hash table built with hash-and-displace (Belazzougui et al. 2009)."""

from __future__ import annotations

from array import array
from collections.abc import Mapping
from itertools import accumulate, count

from xxhash import xxh3_64_intdigest as _hash


class PerfectHash:
    """An immutable mapping from byte strings to integers, with exactly one slot per key.

    The first hash assigns each key to a small bucket. The bucket stores the seed of a second hash
    that maps its keys to free slots. A single-key bucket stores its slot's bitwise complement.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        self._size = len(mapping)
        buckets: list[list[bytes]] = [[] for _ in range(self._size // 2 + 1)]
        for key in mapping:
            buckets[_hash(key) % len(buckets)].append(key)

        self._seeds = array("i", [0] * len(buckets))
        key_by_slot: dict[int, bytes] = {}
        free_slots = (slot for slot in range(self._size) if slot not in key_by_slot)
        for bucket_id, keys in sorted(
            enumerate(buckets), key=lambda bucket: -len(bucket[1])
        ):
            if len(keys) == 1:
                slot = next(free_slots)
                key_by_slot[slot], self._seeds[bucket_id] = keys[0], ~slot
            elif keys:
                self._seeds[bucket_id] = self._displace(keys, key_by_slot)

        keys = [key_by_slot[slot] for slot in range(self._size)]
        self._keys = b"".join(keys)
        self._offsets = array("I", accumulate(map(len, keys), initial=0))
        self._values = array("I", [mapping[key] for key in keys])

    def slot(self, key: bytes) -> int:
        """Return the slot for ``key``. Unknown keys map to an arbitrary slot."""
        seed = self._seeds[_hash(key) % len(self._seeds)]
        return ~seed if seed < 0 else _hash(key, seed) % self._size

    def get(self, key: bytes) -> int | None:
        """Return the value for ``key``, or None if it is not present."""
        if not self._size:
            return None
        slot = self.slot(key)
        stored_key = self._keys[self._offsets[slot] : self._offsets[slot + 1]]
        return self._values[slot] if stored_key == key else None

    def _displace(self, keys: list[bytes], key_by_slot: dict[int, bytes]) -> int:
        """Insert a bucket's keys using the first collision-free seed, and return that seed."""
        for seed in count(1):
            slots = {_hash(key, seed) % self._size: key for key in keys}
            if len(slots) == len(keys) and not any(
                slot in key_by_slot for slot in slots
            ):
                break
        key_by_slot.update(slots)
        return seed
