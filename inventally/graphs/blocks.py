"""Compute connected components within a single edge partition using NumPy."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 2_000_000


def label_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int = EDGES_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Split edges into blocks of bounded size and label each ``node`` with its component ``root`` per block.

    Edges must include ``source_order`` and ``target_order``; the root is the node with the lowest order value.
    """
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= block_size:
            yield _label(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _label(pa.Table.from_batches(buffer))


def _label(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    sort_keys = np.empty(len(endpoints.dictionary), dtype=np.int64)
    sort_keys[codes] = np.concatenate(
        [edges["source_order"].to_numpy(), edges["target_order"].to_numpy()]
    )
    sorted_indices = np.argsort(sort_keys)
    nodes = endpoints.dictionary.take(sorted_indices)
    sources, targets = np.split(np.argsort(sorted_indices)[codes], 2)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(find_component_roots(len(nodes), sources, targets)),
        }
    )


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: link each root to its smallest neighbor, compress paths, and repeat."""
    parent = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_cross_component = parent[sources] != parent[targets]
        sources = parent[sources[is_cross_component]]
        targets = parent[targets[is_cross_component]]
    return parent
