"""Static binary fuse filter over 64-bit keys (Graf and Lemire, 2022), built with numpy.

A filter takes about nine bits per key, never denies a key it holds and
accepts one other key in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinaryFuse:
    seed: int
    segment: int
    table: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        if not self.table.size:
            return np.zeros(len(keys), bool)
        mixed = _mix(keys, self.seed)
        at = _slots(mixed, self.segment, len(self.table))
        return np.bitwise_xor.reduce(self.table[at], axis=0) == _fingerprint(mixed)


def build(keys: np.ndarray) -> BinaryFuse:
    keys = np.unique(np.asarray(keys, np.int64).view(np.uint64))
    if not keys.size:
        return BinaryFuse(0, 4, np.zeros(0, np.uint8))
    n = max(2, len(keys))
    segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    length = (max(1, math.ceil(room / segment) - 2) + 2) * segment
    for seed in range(1, 1000):
        mixed = _mix(keys, seed)
        at = _slots(mixed, segment, length)
        if (order := _peel(at, length)) is not None:
            table, marks = np.zeros(length, np.uint8), _fingerprint(mixed)
            for rows, own in reversed(order):
                table[own] = marks[rows] ^ np.bitwise_xor.reduce(table[at[:, rows]], axis=0)
            return BinaryFuse(seed, segment, table)
    raise RuntimeError("no seed gives a filter for these keys")


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = np.asarray(keys).view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _fingerprint(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def _slots(mixed: np.ndarray, segment: int, length: int) -> np.ndarray:
    """Three slots for each key, in three neighbouring segments."""
    first = ((mixed >> np.uint64(32)) * np.uint64(length - 2 * segment)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (mixed & inside)
    return np.stack([first, second, third]).astype(np.int64)


def _peel(at: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Takes away, round by round, the keys that are alone in a slot; None if some never are."""
    count = np.bincount(at.ravel(), minlength=length)
    rows = np.arange(at.shape[1])
    held = np.zeros(length, np.int64)  # the exclusive or of the keys in a slot: the key itself once it is alone
    for slots in at:
        np.bitwise_xor.at(held, slots, rows)
    order, left, alone = [], at.shape[1], np.flatnonzero(count == 1)
    while alone.size:
        taken, first = np.unique(held[alone], return_index=True)
        order.append((taken, alone[first]))
        left -= len(taken)
        touched = at[:, taken]
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(held, touched, np.broadcast_to(taken, touched.shape))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return None if left else order
