"""A size-bounded Bloom filter for selecting, at scan time, the few rows that need a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.storage import checkpoint, attach_observation

MAX_FILTER_BYTES = 32 << 20

_KEYS_PER_SLOT = 4
# A key's low bits select a 64-bit slot. The six bits at each of these shifts select a bit in it.
_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over 64-bit hashes, with no false negatives.

    The false positive rate is under 1% at two bytes per key. If that would exceed
    ``MAX_FILTER_BYTES``, the size is capped and ``is_overfull`` is set. The higher false positive
    rate then adds work for callers but does not affect correctness.
    """

    slots: Broadcast
    is_overfull: bool

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from the ``key`` column, whose values should be distinct."""
        observed_df, observation = attach_observation(keys.select("key"))
        keys = checkpoint(observed_df)
        required_slots = observation.get["rows"] // _KEYS_PER_SLOT + 1
        num_slots = min(required_slots, MAX_FILTER_BYTES // 8)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
        slot_idx = F.col("key").bitwiseAND(0xFFFFFFFF) % num_slots
        slot_masks = (
            keys.groupBy(slot_idx.cast("int").alias("slot"))
            .agg(F.bit_or(F.expr(mask_expr)))
            .toArrow()
        )
        slots = np.zeros(num_slots, np.int64)
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(
            keys.sparkSession.sparkContext.broadcast(slots), num_slots < required_slots
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = self.slots.value
        masks = np.bitwise_or.reduce([1 << ((keys >> shift) & 63) for shift in _SHIFTS])
        return slots[(keys & 0xFFFFFFFF) % len(slots)] & masks == masks
