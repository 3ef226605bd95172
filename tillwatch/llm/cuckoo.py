"""A cuckoo filter over SHA-256 digests (Fan et al., 2014) with vectorized batch operations."""

from __future__ import annotations

import io

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 64

# A digest is stored as four 64-bit words. Word 0 selects the shard, so the filter uses other words.
DIGEST_WORDS = 4
_BUCKET_WORD, _FINGERPRINT_WORD = 1, 2

_EMPTY_SLOT = 0


class CuckooFilter:
    """A set of digests, each identified by its row index in `keys`.

    A digest's 16-bit fingerprint is stored with its row index in one of two buckets. Fingerprints
    alone reject most absent digests. Each hit is verified against the stored key, so there are no
    false positives. When an insertion finds no free slot, the table is doubled and rebuilt from
    the stored keys.
    """

    def __init__(self, buckets: int = 16):
        self.keys = np.empty((0, DIGEST_WORDS), np.uint64)
        self._allocate(buckets)

    @property
    def buckets(self) -> int:
        """The number of buckets, a power of two."""
        return len(self._fingerprints)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is absent."""
        slots = self._slots(keys)
        return np.where(slots >= 0, self._rows.ravel()[slots], -1)

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Insert the keys and return their row indices. Duplicate keys share an index."""
        rows = self.find(keys)
        absent = rows < 0
        new_keys, inverse = np.unique(keys[absent], axis=0, return_inverse=True)
        first_new_row = len(self.keys)
        rows[absent] = first_new_row + inverse.ravel()
        self.keys = np.concatenate([self.keys, new_keys])
        pending_rows = np.arange(first_new_row, len(self.keys))
        while len(self.keys) > self._rows.size or not self._place(pending_rows):
            self._allocate(2 * self.buckets)
            pending_rows = np.arange(len(self.keys))
        return rows

    def delete(self, keys: np.ndarray) -> np.ndarray:
        """Delete the keys if present, compact the rest and return a mask of the retained rows."""
        slots = self._slots(keys)
        slots = slots[slots >= 0]
        keep_mask = np.ones(len(self.keys), bool)
        keep_mask[self._rows.ravel()[slots]] = False
        self._fingerprints.ravel()[slots] = _EMPTY_SLOT
        occupied = self._fingerprints != _EMPTY_SLOT
        self._rows[occupied] = (np.cumsum(keep_mask) - 1)[self._rows[occupied]]
        self.keys = self.keys[keep_mask]
        return keep_mask

    def to_bytes(self) -> bytes:
        """Serialize the table and the stored keys for `from_bytes`."""
        stream = io.BytesIO()
        for array in (self._fingerprints, self._rows, self.keys):
            np.save(stream, array)
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Deserialize a filter without reinserting its keys."""
        stream, restored = io.BytesIO(data), cls()
        restored._fingerprints, restored._rows, restored.keys = (
            np.load(stream) for _ in range(3)
        )
        return restored

    def _allocate(self, buckets: int) -> None:
        self._fingerprints = np.full(
            (buckets, SLOTS_PER_BUCKET), _EMPTY_SLOT, np.uint16
        )
        self._rows = np.zeros((buckets, SLOTS_PER_BUCKET), np.int32)

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = (keys[:, _FINGERPRINT_WORD] % 0xFFFF + 1).astype(np.uint16)
        return fingerprints, (keys[:, _BUCKET_WORD] % self.buckets).astype(np.int64)

    def _other_bucket(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Derive the alternate bucket from bucket and fingerprint, so relocation needs no key."""
        fingerprint_hashes = fingerprints.astype(np.int64) * 0x9E3779B1 >> 7
        return buckets ^ (fingerprint_hashes | 1) % self.buckets

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary_buckets = self._address(keys)
        matched_slots = np.full(len(keys), -1)
        for buckets in (
            primary_buckets,
            self._other_bucket(fingerprints, primary_buckets),
        ):
            hits, columns = np.nonzero(
                self._fingerprints[buckets] == fingerprints[:, None]
            )
            slots = buckets[hits] * SLOTS_PER_BUCKET + columns
            verified = (self.keys[self._rows.ravel()[slots]] == keys[hits]).all(axis=1)
            matched_slots[hits[verified]] = slots[verified]
        return matched_slots

    def _place(self, rows: np.ndarray) -> bool:
        """Assign stored keys to slots; return False if any are unplaced after `MAX_KICKS` rounds.

        In each round, one pending key per bucket takes a free slot or evicts an existing entry.
        Evicted entries and the remaining pending keys then try their alternate bucket.
        """
        rows = rows.copy()
        fingerprints, buckets = self._address(self.keys[rows])
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(rows):
                break
            target_buckets, selected = np.unique(buckets, return_index=True)
            free = self._fingerprints[target_buckets] == _EMPTY_SLOT
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = target_buckets, np.where(
                free.any(axis=1), free.argmax(axis=1), eviction_slots
            )
            for table, pending in (
                (self._fingerprints, fingerprints),
                (self._rows, rows),
            ):
                table[slots], pending[selected] = pending[selected], table[slots]
            unplaced = fingerprints != _EMPTY_SLOT
            fingerprints = fingerprints[unplaced]
            rows = rows[unplaced]
            buckets = self._other_bucket(fingerprints, buckets[unplaced])
        return not len(rows)
