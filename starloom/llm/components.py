"""Connected components of a graph of linked texts."""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.operators.components import connected_components
from starloom.runtime.scratch import materialize_and_clean_up

# Edges per block. Bounds task memory without affecting the result.
BLOCK_LINKS = 250_000


def label_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the materialized edges (`a`, `b`) with its `component` representative.

    Before any shuffle, each block of edges is contracted to star graphs with the same connectivity.
    With fewer edges and shorter paths, the distributed contraction needs fewer iterations.
    """
    # Coalesce small files so that each task processes about one full block.
    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / BLOCK_LINKS)))
    star_edges = coalesced.mapInArrow(
        functools.partial(_contract_blocks, size=BLOCK_LINKS), edges.schema
    )
    return materialize_and_clean_up(connected_components, star_edges)


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        for start in range(0, len(batch), size):
            block.append(batch.slice(start, size))
            num_edges += len(block[-1])
            if num_edges >= size:
                yield _contract_to_stars(block)
                block, num_edges = [], 0
    if block:
        yield _contract_to_stars(block)


def _contract_to_stars(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Connect each node to the minimum node in its component, using hooking and pointer jumping."""
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in edge_batches]
    )
    nodes = endpoints.unique().sort()
    edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.any(roots[edge_index[0]] != roots[edge_index[1]]):
        np.minimum.at(
            roots, roots[edge_index].max(axis=0), roots[edge_index].min(axis=0)
        )
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return pa.record_batch({"a": nodes.take(roots), "b": nodes})
