"""Bit-sliced index for inner product search over one block of integer vectors.

A bit-sliced index (BSI) stores one unsigned value per row as bitmaps: slice i holds bit i of every
row, packed 64 rows per word. The first axis is the slice, least significant first, and the last is
the word. Algorithms follow Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class SlicedBlock:
    """Vectors sorted by `ids`, stored as offsets from the per-dimension minimums in `lowest`."""

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray
    """Bitmaps with shape (slices, dimensions, words)."""

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "SlicedBlock":
        order = np.argsort(ids, kind="stable")
        min_values = vectors.min(axis=0)
        offsets = (vectors[order] - min_values).T
        bit_width = max(int(offsets.max()).bit_length(), 1)
        slices = [
            _pack_bitmap((offsets >> bit & 1).astype(bool)) for bit in range(bit_width)
        ]
        return cls(ids[order], min_values, np.stack(slices))

    def search(
        self, query: np.ndarray, k: int, without_id: int
    ) -> list[tuple[int, int]]:
        """Return the top `k` (id, inner product) pairs, unordered. Ties go to smaller ids."""
        sums, bias = self._inner_products(query[: len(self.lowest)])
        rows = _top_k_rows(sums, _pack_bitmap(self.ids != without_id), k)
        bits = sums[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        values = np.packbits(bits.T.astype(bool), axis=1, bitorder="little")
        scores = [bias + int.from_bytes(value.tobytes(), "little") for value in values]
        return list(zip(self.ids[rows].tolist(), scores))

    def _inner_products(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a BSI and a constant bias that add up to each row's inner product.

        Dimensions with negative weights use their bitwise complement to avoid subtraction.
        """
        operand_indices = np.arange(len(weights)) + len(self.lowest) * (weights < 0)
        magnitudes = np.abs(weights)
        total = self.slices[:0, 0]
        for bit in reversed(range(int(magnitudes.max(initial=0)).bit_length())):
            doubled = np.concatenate([np.zeros_like(self.slices[:1, 0]), total])
            selected = operand_indices[magnitudes >> bit & 1 == 1]
            total = (
                _add(doubled, _sum(self._operands[:, selected]))
                if len(selected)
                else doubled
            )
        max_offset = 2 ** len(self.slices) - 1
        pairs = zip(weights.tolist(), self.lowest.tolist())
        return total, sum(
            weight * (low + max_offset * (weight < 0)) for weight, low in pairs
        )

    @cached_property
    def _operands(self) -> np.ndarray:
        return np.concatenate([self.slices, ~self.slices], axis=1)


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two BSIs using ripple-carry addition on their bitmaps."""
    shorter, longer = sorted([left, right], key=len)
    total = np.concatenate([longer, np.zeros_like(longer[:1])])
    total[: len(shorter)] ^= shorter
    generated_carries = shorter & longer[: len(shorter)]
    carry = total[-1]
    for bit, bit_slice in enumerate(total[:-1]):
        bit_slice ^= carry
        carry &= ~bit_slice
        if bit < len(generated_carries):
            carry |= generated_carries[bit]
    return total


def _sum(operands: np.ndarray) -> np.ndarray:
    """Sum the BSIs along the second axis by pairwise reduction."""
    while operands.shape[1] > 1:
        if operands.shape[1] % 2:
            operands = np.concatenate(
                [operands, np.zeros_like(operands[:, :1])], axis=1
            )
        half = operands.shape[1] // 2
        operands = _add(operands[:, :half], operands[:, half:])
    return operands[:, 0]


def _top_k_rows(bsi: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest candidates, scanning from the highest slice down."""
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in bsi[::-1]:
        tentative = confirmed | tied & bit_slice
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bit_slice
        else:
            confirmed, tied = tentative, tied & ~bit_slice
    # Rows that are still tied have identical values, so fill the remaining slots in row order.
    return np.concatenate([_set_bit_indices(confirmed), _set_bit_indices(tied)])[:k]


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    padded = np.zeros((*mask.shape[:-1], -(-mask.shape[-1] // 64) * 64), bool)
    padded[..., : mask.shape[-1]] = mask
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
