"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` label of each `node` that has an edge (`a`, `b`) to another node.

    The label is an arbitrary node ID from the component. Each iteration relabels every node with
    the lowest-priority node among itself and its neighbours, then merges nodes with the same label.
    Priorities are rehashed each time, so a chain halves per iteration regardless of its node IDs,
    and each iteration processes a smaller graph.
    """
    edges = materialize(_to_undirected(edges))
    mappings = []
    while not edges.isEmpty():
        # The first iteration uses node IDs, which immediately contracts every star subgraph
        # centred on its smallest node.
        priority = (
            F.xxhash64("neighbour", F.lit(len(mappings)))
            if mappings
            else F.col("neighbour")
        )
        mapping = _select_component_labels(edges, priority)
        mappings.append(mapping)
        edges = materialize(
            _to_undirected(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _select_component_labels(edges: DataFrame, priority: Column) -> DataFrame:
    endpoints = F.explode(F.array("a", "b"))
    adjacency = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("neighbour")
    )
    min_neighbour = F.min(F.struct(priority.alias("priority"), "neighbour"))
    return adjacency.groupBy("node").agg(min_neighbour["neighbour"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "_new_name"), column)
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")
