"""Hamming-distance similarity join on 64-bit fingerprints, using a hierarchical index in Gray code order.

Adjacent fingerprints in Gray code order share most of their bits. Each node covers a contiguous range and stores
two bitmasks: ``ones`` for bits set in every fingerprint and ``zeros`` for bits unset in every fingerprint. The bits
where one node has ones and another has zeros give a lower bound on their Hamming distance. The bound tightens
with depth, and the pair of subtrees is pruned once it exceeds the maximum distance (Tang et al., 2015).

A single tree would have to traverse every branch until the bound is exceeded. However, fingerprints within the
maximum distance must match on at least one of ``max_distance + 1`` bit blocks. The index therefore builds one
tree per block, with that block rotated to the most significant bits and required to match exactly.

The upper levels are Spark DataFrames. Their leaves are bounded-size pages, which are indexed further within tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventally.graphs.blocks import find_component_roots
from inventally.llm.corpus import StagedWorkspace, ship_library
from inventally.operators.ranking import sort_with_row_number

PAGE_SIZE = 8192

_TABLE_FAN_OUT = 32
_PAGE_FAN_OUT = 4
_PAIR_BATCH_SIZE = 2**13
_PAGE_SCHEMA = "tree int, first long, last long, ones long, zeros long, codes binary"


@dataclass(frozen=True)
class GrayIndex:
    """Index layout for a given maximum Hamming distance."""

    max_distance: int
    page_size: int = PAGE_SIZE

    def __post_init__(self):
        if not 0 <= self.max_distance < 64:
            raise ValueError(
                f"max_distance must be from 0 to 63, not {self.max_distance}"
            )

    @property
    def block_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    def links(self, fingerprints: DataFrame, workspace: StagedWorkspace) -> DataFrame:
        """Return ``source``/``target`` edges that connect distinct fingerprints within ``max_distance``.

        The edges preserve connected components rather than listing every match, so a page pair produces
        fewer edges than it has fingerprints, regardless of how many of them match.
        """
        ship_library(fingerprints.sparkSession)
        sorted_ranks = (
            self._gray_ranks(fingerprints)
            .repartitionByRange("tree", "rank")
            .sortWithinPartitions("tree", "rank")
        )
        pages = workspace.save(sorted_ranks.mapInArrow(self.cut_pages, _PAGE_SCHEMA))
        pairs = self.page_pairs(pages.drop("codes"))
        for side in ("left", "right"):
            pairs = pairs.join(
                pages.selectExpr("tree", f"first AS {side}", f"codes AS {side}_codes"),
                ["tree", side],
            )
        return pairs.mapInArrow(self.link_pages, "source long, target long")

    def page_pairs(self, pages: DataFrame) -> DataFrame:
        """Traverse the upper levels to find candidate page pairs, identifying each page by its first rank."""
        levels = [
            sort_with_row_number(pages, "node", "tree", "first").withColumn(
                "node", F.col("node") - 1
            )
        ]
        n_nodes = pages.count()
        while (n_nodes := -(-n_nodes // _TABLE_FAN_OUT)) > 1:
            mask_aggs = [F.bit_and(name).alias(name) for name in ("ones", "zeros")]
            parents = levels[-1].groupBy("tree", _parent().alias("node"))
            levels.append(
                parents.agg(
                    F.min("first").alias("first"),
                    F.max("last").alias("last"),
                    *mask_aggs,
                )
            )

        roots = pages.sparkSession.range(self.max_distance + 1, numPartitions=1)
        pairs = roots.selectExpr(
            "int(id) AS tree",
            "struct(0L AS node) AS left",
            "struct(0L AS node) AS right",
        )
        for nodes in reversed(levels):
            pairs = pairs.selectExpr(
                "tree", "left.node AS left_parent", "right.node AS right_parent"
            )
            for side in ("left", "right"):
                children = nodes.select(
                    "tree", _parent().alias(f"{side}_parent"), F.struct("*").alias(side)
                )
                pairs = pairs.join(children, ["tree", f"{side}_parent"])
            pairs = pairs.filter(self._may_be_close(F.col("left"), F.col("right")))
        return pairs.selectExpr("tree", "left.first AS left", "right.first AS right")

    def _may_be_close(self, left: Column, right: Column) -> Column:
        diff_mask = (
            left["ones"]
            .bitwiseAND(right["zeros"])
            .bitwiseOR(left["zeros"].bitwiseAND(right["ones"]))
        )
        suffix_bits = 64 - self.block_bits
        prefixes_overlap = F.shiftright(left["last"], suffix_bits) >= F.shiftright(
            right["first"], suffix_bits
        )
        return (
            (left["node"] <= right["node"])
            & prefixes_overlap
            & (F.bit_count(diff_mask) <= self.max_distance)
        )

    def _gray_ranks(self, fingerprints: DataFrame) -> DataFrame:
        rotation = f"tree * {self.block_bits}"
        entries = fingerprints.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.max_distance)))
        ).selectExpr(
            "tree",
            f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, 64 - {rotation}) AS rank",
        )
        for power in range(6):
            entries = entries.withColumn(
                "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {2**power})")
            )
        return entries

    def cut_pages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each tree's sorted entries into pages with their rank bounds, bitmasks and rotated ``codes``."""
        for batch in batches:
            trees = batch["tree"].to_numpy()
            ranks = batch["rank"].to_numpy()
            for tree in np.unique(trees):
                tree_ranks = ranks[trees == tree]
                for page in np.array_split(
                    tree_ranks, -(-len(tree_ranks) // self.page_size)
                ):
                    codes = page ^ (page.view(np.uint64) >> np.uint64(1)).view(np.int64)
                    masks = {
                        "ones": [np.bitwise_and.reduce(codes)],
                        "zeros": [np.bitwise_and.reduce(~codes)],
                    }
                    bounds = {"tree": [tree], "first": page[:1], "last": page[-1:]}
                    yield pa.record_batch(
                        {**bounds, **masks, "codes": [codes.tobytes()]}
                    )

    def link_pages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each page pair, yield an edge from every non-root fingerprint to its connected component's root."""
        for batch in batches:
            for pair in (
                batch.slice(row, 1).to_pylist()[0] for row in range(len(batch))
            ):
                left, right = (
                    np.frombuffer(pair[f"{side}_codes"], np.uint64)
                    for side in ("left", "right")
                )
                is_same_page = pair["left"] == pair["right"]
                codes = left if is_same_page else np.concatenate([left, right])
                roots = np.arange(len(codes))
                for left_idx, right_idx in self.close_pairs(left, right, is_same_page):
                    right_idx = right_idx + len(codes) - len(right)
                    roots = find_component_roots(
                        len(codes), roots[left_idx], roots[right_idx]
                    )[roots]
                rotation = pair["tree"] * self.block_bits
                fingerprints = (
                    codes >> np.uint64(rotation) | codes << np.uint64(-rotation % 64)
                ).view(np.int64)
                is_non_root = fingerprints != fingerprints[roots]
                yield pa.record_batch(
                    {
                        "source": fingerprints[is_non_root],
                        "target": fingerprints[roots[is_non_root]],
                    }
                )

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, is_same_page: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse both pages' trees together and yield the index pairs of matching codes in bounded batches."""
        depth = 1
        while _PAGE_FAN_OUT**depth < max(len(left), len(right)):
            depth += 1
        left_levels = _compute_node_masks(left, depth)
        right_levels = _compute_node_masks(right, depth)
        left_offsets, right_offsets = np.divmod(
            np.arange(_PAGE_FAN_OUT**2), _PAGE_FAN_OUT
        )
        stack = [(depth - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, left_parents, right_parents = stack.pop()
            (left_ones, left_zeros), (right_ones, right_zeros) = (
                left_levels[level],
                right_levels[level],
            )
            i = (left_parents[:, None] * _PAGE_FAN_OUT + left_offsets).ravel()
            j = (right_parents[:, None] * _PAGE_FAN_OUT + right_offsets).ravel()
            is_valid = (
                (i < len(left_ones))
                & (j < len(right_ones))
                & ((i <= j) | (not is_same_page))
            )
            i, j = i[is_valid], j[is_valid]
            diff_mask = left_ones[i] & right_zeros[j] | left_zeros[i] & right_ones[j]
            is_candidate = (diff_mask < 2 ** (64 - self.block_bits)) & (
                np.bitwise_count(diff_mask) <= self.max_distance
            )
            i, j = i[is_candidate], j[is_candidate]
            if level == 0:
                yield i, j
            else:
                chunks = (
                    slice(start, start + _PAIR_BATCH_SIZE)
                    for start in range(0, len(i), _PAIR_BATCH_SIZE)
                )
                stack += [(level - 1, i[chunk], j[chunk]) for chunk in chunks]


def _compute_node_masks(codes: np.ndarray, depth: int) -> list[tuple[np.ndarray, ...]]:
    """Compute the ``ones`` and ``zeros`` bitmasks for each level of a page's tree, starting from the leaves."""
    levels = [(codes, ~codes)]
    while len(levels) < depth:
        group_starts = np.arange(0, len(levels[-1][0]), _PAGE_FAN_OUT)
        levels.append(
            tuple(np.bitwise_and.reduceat(masks, group_starts) for masks in levels[-1])
        )
    return levels


def _parent() -> Column:
    return F.expr(f"node DIV {_TABLE_FAN_OUT}")
