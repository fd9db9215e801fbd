"""Batched invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher, 2011).

Each table has three subtables, and a 64-bit key hashes to one cell in each. A cell stores the count of its keys,
their XOR, and the XOR of their checksums. Subtracting two tables cancels all shared keys, regardless of how many.
A cell left with a single key is pure: its key can be decoded, and removing that key may make other cells pure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NUM_HASHES = 3
CELL_DTYPE = np.dtype([("count", "<i4"), ("keys", "<u8"), ("checksums", "<u4")])
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


@dataclass(frozen=True)
class KeySets:
    """A batch of ``count`` key sets, stored as a flat ``keys`` array with each key's set index in ``owners``."""

    count: int
    owners: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, key_lists: pa.ListArray) -> KeySets:
        lengths = key_lists.value_lengths().to_numpy()
        return cls(
            len(key_lists),
            np.repeat(np.arange(len(key_lists)), lengths),
            key_lists.flatten().to_numpy().view(np.uint64),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.count)

    def subset(self, mask: np.ndarray) -> KeySets:
        """Return the sets selected by the boolean ``mask``, reindexed from zero."""
        key_mask = mask[self.owners]
        return KeySets(
            int(mask.sum()),
            np.cumsum(mask)[self.owners[key_mask]] - 1,
            self.keys[key_mask],
        )

    def as_lists(self) -> pa.ListArray:
        """Return each set as a list of signed integers in ascending order."""
        signed_keys = self.keys.view(np.int64)
        offsets = np.append(0, np.cumsum(self.sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, signed_keys[np.lexsort((signed_keys, self.owners))]
        )


def build(key_sets: KeySets, num_cells: int) -> np.ndarray:
    """Build a table of ``num_cells`` cells for each key set, with one table per array row."""
    tables = np.zeros((key_sets.count, num_cells), CELL_DTYPE)
    _update_cells(tables, key_sets.owners, key_sets.keys, np.int32(1))
    return tables


def count_keys(tables: np.ndarray) -> np.ndarray:
    return tables["count"].sum(axis=1) // NUM_HASHES


def subtract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left.copy()
    difference["count"] -= right["count"]
    difference["keys"] ^= right["keys"]
    difference["checksums"] ^= right["checksums"]
    return difference


def peel(differences: np.ndarray) -> tuple[np.ndarray, KeySets, KeySets]:
    """Decode subtracted tables. Return a mask of fully decoded tables, and their left-only and right-only keys."""
    tables, (num_tables, num_cells) = differences.copy(), differences.shape
    recovered = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
    # Each removed key permanently empties a cell, which bounds the number of iterations.
    for _ in range(num_cells):
        table_indices, cell_indices = np.nonzero(np.abs(tables["count"]) == 1)
        candidates = tables[table_indices, cell_indices]
        is_pure = candidates["checksums"] == _key_checksums(candidates["keys"])
        if not is_pure.any():
            break
        # Deduplicate, since the same key may appear in several pure cells.
        table_indices, keys, signs = (
            table_indices[is_pure],
            candidates["keys"][is_pure],
            candidates["count"][is_pure],
        )
        order = np.lexsort((keys, table_indices))
        unique_indices = order[
            np.append(
                True, (np.diff(table_indices[order]) != 0) | (np.diff(keys[order]) != 0)
            )
        ]
        recovered.append(
            (table_indices[unique_indices], keys[unique_indices], signs[unique_indices])
        )
        _update_cells(
            tables,
            table_indices[unique_indices],
            keys[unique_indices],
            -signs[unique_indices],
        )

    is_decoded = (tables == np.zeros((), CELL_DTYPE)).all(axis=1)
    table_indices, keys, signs = map(np.concatenate, zip(*recovered))
    left_mask, right_mask = (
        is_decoded[table_indices] & (signs == sign) for sign in (1, -1)
    )
    return (
        is_decoded,
        KeySets(num_tables, table_indices[left_mask], keys[left_mask]),
        KeySets(num_tables, table_indices[right_mask], keys[right_mask]),
    )


def to_binary(tables: np.ndarray) -> pa.Array:
    return pa.array([table.tobytes() for table in tables], pa.binary())


def from_binary(serialised: pa.Array, num_cells: int) -> np.ndarray:
    tables = serialised.to_pylist()
    if any(len(table) != num_cells * CELL_DTYPE.itemsize for table in tables):
        raise ValueError(f"A fingerprint does not have {num_cells} cells")
    return np.frombuffer(b"".join(tables), CELL_DTYPE).reshape(len(tables), num_cells)


def _update_cells(
    tables: np.ndarray, table_indices: np.ndarray, keys: np.ndarray, signs: np.ndarray
) -> None:
    """Insert or remove keys in place, according to ``signs``.

    The hash is seeded with the table size, so keys that collide in one table are redistributed in a larger one.
    """
    num_cells = tables.shape[1]
    checksums = _key_checksums(keys)
    flat_cells = tables.reshape(-1)
    subtable_size = num_cells // NUM_HASHES
    for subtable in range(NUM_HASHES):
        cell_indices = (
            table_indices * num_cells
            + subtable * subtable_size
            + (_mix_hash(keys, num_cells + subtable) % np.uint64(subtable_size)).astype(
                np.int64
            )
        )
        np.add.at(flat_cells["count"], cell_indices, signs)
        np.bitwise_xor.at(flat_cells["keys"], cell_indices, keys)
        np.bitwise_xor.at(flat_cells["checksums"], cell_indices, checksums)


def _key_checksums(keys: np.ndarray) -> np.ndarray:
    return _mix_hash(keys, 1).astype(np.uint32)


def _mix_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    bits = keys + np.uint64(seed * GOLDEN % 2**64)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(FIRST_MULTIPLIER)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(SECOND_MULTIPLIER)
    return bits ^ bits >> np.uint64(31)
