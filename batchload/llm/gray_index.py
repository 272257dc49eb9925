"""Exact Hamming-distance self-join of 64-bit codes using a Gray-order hierarchical index.

Codes that are adjacent in Gray order share most leading bits. The index sorts them that way and
builds a tree over consecutive runs. Each node stores a ``mask`` of the bits common to all its codes
and the ``pattern`` of those bits. If two nodes' patterns differ at a bit set in both masks, so does
every pair of their codes. These differences only accumulate with depth, so a node pair is pruned as
soon as they exceed the maximum distance (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

This alone prunes little near the root, so the bits are also split into blocks. Two matching codes
can differ in at most ``max_distance`` blocks, and one tree is built for each combination of the
blocks they must share. Those blocks form the tree's sort prefix and must match exactly.

Levels above the pages are DataFrames traversed with joins; a task traverses the remaining levels
for each page pair. Pages have a fixed size, so dense clusters are spread evenly across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchload.llm.components import spanning_edges
from batchload.llm.ordering import with_row_index
from batchload.llm.tasks import Columns, map_batches
from batchload.storage import checkpoint, attach_observation

_UPPER_FANOUT = 32
_PAGE_FANOUT = 4


@dataclass(frozen=True)
class ForestLayout:
    """The split of a code's bits into blocks, which determines the trees in the index."""

    max_distance: int
    blocks: int

    @classmethod
    def sized_for(
        cls, num_codes: int, max_distance: int, page_size: int
    ) -> ForestLayout:
        """Choose the fewest trees such that random codes sharing a prefix fit on about one page."""
        for num_blocks in range(max_distance + 1, min(2 * max_distance + 2, 64) + 1):
            layout = cls(max_distance, num_blocks)
            if num_codes >> layout.leading_bits <= page_size:
                break
        return layout

    @property
    def leading_bits(self) -> int:
        return (self.blocks - self.max_distance) * (64 // self.blocks)

    def arrangements(self, code_col: str) -> Column:
        """Return one permuted code per tree, with that tree's prefix blocks moved to the front."""
        width, remainder_bits = divmod(64, self.blocks)
        tree_exprs = []
        for prefix in combinations(range(self.blocks), self.blocks - self.max_distance):
            order = [
                *prefix,
                *(block for block in range(self.blocks) if block not in prefix),
            ]
            block_exprs = [
                f"shiftleft(shiftrightunsigned(shiftleft({code_col}, {block * width}), {64 - width}), "
                f"{64 - (position + 1) * width})"
                for position, block in enumerate(order)
            ]
            tree_exprs.append(
                " | ".join(
                    [*block_exprs, f"({code_col} & {(1 << remainder_bits) - 1}L)"]
                )
            )
        return F.expr(f"array({', '.join(tree_exprs)})")

    def may_link(self, left: Column, right: Column) -> Column:
        """Check whether two nodes may contain codes with equal prefixes within ``max_distance``."""
        common_mask = left["mask"].bitwiseAND(right["mask"])
        diff_bits = left["pattern"].bitwiseXOR(right["pattern"]).bitwiseAND(common_mask)
        prefix_diff = F.shiftrightunsigned(diff_bits, 64 - self.leading_bits)
        return (prefix_diff == 0) & (F.bit_count(diff_bits) <= self.max_distance)

    def tolerates(self, diff_bits: np.ndarray) -> np.ndarray:
        """Apply the ``may_link`` check to a NumPy array of precomputed bit differences."""
        prefix_diff = diff_bits >> np.uint64(64 - self.leading_bits)
        return (prefix_diff == 0) & (np.bitwise_count(diff_bits) <= self.max_distance)


def find_hamming_edges(
    codes: DataFrame, max_distance: int, page_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` that connect near-duplicate values of the ``code`` column.

    The edges form the same connected components as all pairs within ``max_distance`` bits, without
    listing every pair in a dense group. Duplicate codes count once, and nulls are ignored.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    observed_df, observation = attach_observation(
        codes.select("code").dropna().distinct()
    )
    distinct_codes = checkpoint(observed_df)
    num_codes = observation.get["rows"]
    layout = ForestLayout.sized_for(num_codes, max_distance, page_size)

    pages = checkpoint(_build_pages(distinct_codes, num_codes, layout, page_size))
    pairs = _find_candidate_page_pairs(
        pages.drop("entries"), -(-num_codes // page_size), layout
    )
    for side in ("left", "right"):
        page_entries = pages.selectExpr(
            "tree", f"node AS {side}", f"entries AS {side}s"
        )
        pairs = pairs.join(page_entries, ["tree", side])

    def compare_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            edges = [
                _find_edges_between_pages(left.values, right.values, layout)
                for left, right in zip(batch["lefts"], batch["rights"])
            ]
            yield dict(zip("ab", map(np.concatenate, zip(*edges))))

    return map_batches(
        pairs.select("lefts", "rights"), compare_pages, "a bigint, b bigint"
    )


def _build_pages(
    codes: DataFrame, num_codes: int, layout: ForestLayout, page_size: int
) -> DataFrame:
    """Split each tree's Gray-ordered codes into numbered pages, each with a mask and pattern."""
    entries = codes.select(
        "code", F.posexplode(layout.arrangements("code")).alias("tree", "bits")
    )
    # A Gray code's rank is the prefix XOR of its bits, starting from the most significant.
    entries = entries.withColumn("rank", F.col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    page_id = F.expr(f"(place - tree * {num_codes}L) DIV {page_size}").alias("node")
    leaves = with_row_index(entries, "place", "tree", "rank").select(
        "tree",
        page_id,
        F.lit(-1).cast("bigint").alias("mask"),
        F.col("bits").alias("pattern"),
        F.struct("place", "bits", "code").alias("entry"),
    )
    sorted_entries = F.sort_array(F.collect_list("entry"))
    page_entries = F.transform(sorted_entries, lambda entry: entry.dropFields("place"))
    return leaves.groupBy("tree", "node").agg(
        *_common_bit_aggregates(), page_entries.alias("entries")
    )


def _common_bit_aggregates() -> list[Column]:
    """Return aggregates that compute a node's mask and pattern from those of its descendants."""
    mask_expr = "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))"
    return [F.expr(mask_expr).alias("mask"), F.bit_and("pattern").alias("pattern")]


def _find_candidate_page_pairs(
    pages: DataFrame, pages_per_tree: int, layout: ForestLayout
) -> DataFrame:
    """Traverse each tree from the root and return the unpruned page pairs, ``left <= right``."""
    spans = [1]
    while spans[-1] * _UPPER_FANOUT < pages_per_tree:
        spans.append(spans[-1] * _UPPER_FANOUT)
    pairs = pages.filter("node = 0").selectExpr("tree", "node AS left", "node AS right")
    for span in reversed(spans):
        nodes = pages.groupBy("tree", F.expr(f"node DIV {span} AS node")).agg(
            *_common_bit_aggregates()
        )
        children_by_parent = nodes.groupBy(
            "tree", F.expr(f"node DIV {_UPPER_FANOUT} AS parent")
        ).agg(F.collect_list(F.struct("node", "mask", "pattern")).alias("children"))
        for side in ("left", "right"):
            children = children_by_parent.selectExpr(
                "tree", f"parent AS {side}", f"children AS {side}s"
            )
            pairs = pairs.join(children, ["tree", side])
        left, right = F.col("left"), F.col("right")
        pairs = (
            pairs.select("tree", "rights", F.explode("lefts").alias("left"))
            .select("tree", "left", F.explode("rights").alias("right"))
            .filter((left["node"] <= right["node"]) & layout.may_link(left, right))
            .select("tree", left["node"].alias("left"), right["node"].alias("right"))
        )
    return pairs


def _find_edges_between_pages(
    left: pa.StructArray, right: pa.StructArray, layout: ForestLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse two pages' subtrees level by level and return spanning edges for matching codes."""
    depth = 0
    while _PAGE_FANOUT**depth < max(len(left), len(right)):
        depth += 1
    left_child, right_child = np.divmod(np.arange(_PAGE_FANOUT**2), _PAGE_FANOUT)
    a = b = np.zeros(1, np.int64)
    for (mask_a, bits_a), (mask_b, bits_b) in zip(
        _build_tree_levels(left, depth), _build_tree_levels(right, depth)
    ):
        a = (a[:, None] * _PAGE_FANOUT + left_child).ravel()
        b = (b[:, None] * _PAGE_FANOUT + right_child).ravel()
        is_candidate = layout.tolerates((bits_a[a] ^ bits_b[b]) & mask_a[a] & mask_b[b])
        a, b = a[is_candidate], b[is_candidate]
    a = left.field("code").to_numpy().take(a, mode="clip")
    b = right.field("code").to_numpy().take(b, mode="clip")
    return spanning_edges(a[a != b], b[a != b])


def _build_tree_levels(
    page: pa.StructArray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return masks and patterns per level below a page's root, top down, padded with its last code."""
    patterns = page.field("bits").to_numpy().view(np.uint64)
    patterns = patterns.take(np.arange(_PAGE_FANOUT**depth), mode="clip")
    masks, levels = ~np.zeros_like(patterns), []
    for _ in range(depth):
        levels.append((masks, patterns))
        siblings = patterns.reshape(-1, _PAGE_FANOUT)
        common_bits = masks.reshape(-1, _PAGE_FANOUT) & ~(siblings ^ siblings[:, :1])
        masks = np.bitwise_and.reduce(common_bits, axis=1)
        patterns = siblings[:, 0]
    return levels[::-1]
