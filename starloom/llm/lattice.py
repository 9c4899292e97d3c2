"""Segment words into subword pieces using a join-based lattice and Viterbi decoding.

A word's substrings, up to the maximum piece length, are joined to the piece table. The matches
form the edges of the word's lattice, and the minimum-cost path through it is the encoding.

For a unigram model, the path cost is the sum of the negated piece scores. That would not reproduce
the ids of a BPE model, which greedily applies the best-ranked available merge. For BPE, the path
cost is instead the sorted list of all merges within its pieces, compared lexicographically. The
minimum-cost path has the best merge, then the next best compatible merge, and so on, which matches
the greedy result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starloom.functions.literals import array_literal
from starloom.llm.columns import bind, broadcast_if_small
from starloom.llm.piece_model import MERGE_END_UNIT, PieceModel

# Terminates every merge list so that an extra merge makes the list sort lower rather than higher.
_MERGE_SENTINEL = 2**63 - 1


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece `ids` for each word. Input rows must be distinct and have a non-empty `word`.

    If the input is partitioned by any of its columns, the edges are never shuffled.
    """
    pieces = broadcast_if_small(
        words.sparkSession.createDataFrame(model.table), len(model.table)
    )
    max_piece_len = max(map(len, model.table["piece"].to_pylist()))
    start, stop = F.col("start"), F.col("stop")
    edges = (
        words.withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(F.sequence(F.greatest(stop - max_piece_len, F.lit(0)), stop - 1)),
        )
        .withColumn("piece", F.substring("word", start + 1, stop - start))
        .join(pieces, "piece", "left")
        .filter(F.col("id").isNotNull() | (stop - start == 1))
    )
    lattice = F.collect_list(F.struct("start", "stop", "id", "cost"))
    ids = bind(lattice, lambda word_edges: _viterbi_path(word_edges, model))
    return edges.groupBy(*words.columns).agg(ids.alias("ids"))


def _viterbi_path(edges: Column, model: PieceModel) -> Column:
    """Find the best incoming edge at each position, then backtrack from the end of the word."""

    def forward_step(best_edges: Column, stop: Column) -> Column:
        def score_edge(edge: Column) -> Column:
            cost = _add_cost(best_edges[edge["start"]]["cost"], edge, model)
            return F.struct(
                cost.alias("cost"), edge["start"].alias("start"), edge["id"].alias("id")
            )

        candidates = F.transform(
            F.filter(edges, lambda edge: edge["stop"] == stop), score_edge
        )
        return _concat_arrays(best_edges, F.array(F.array_min(candidates)))

    def backtrack(best_edges: Column) -> Column:
        def backward_step(path: Column, stop: Column) -> Column:
            piece_id = best_edges[stop]["id"]
            ids = F.when(piece_id.isNotNull(), F.array(piece_id)).otherwise(
                _byte_fallback(stop, model)
            )
            extended_path = _path(
                best_edges[stop]["start"], _concat_arrays(ids, path["ids"])
            )
            return F.when(path["start"] == stop, extended_path).otherwise(path)

        empty_path = _path(F.length("word"), F.array().cast("array<int>"))
        return F.aggregate(F.reverse(stops), empty_path, backward_step)["ids"]

    stops = F.sequence(F.lit(1), F.length("word"))
    initial_cost = F.array(F.lit(_MERGE_SENTINEL)) if model.is_bpe else F.lit(0.0)
    initial_state = F.struct(
        initial_cost.alias("cost"), F.lit(0).alias("start"), F.lit(0).alias("id")
    )
    return F.aggregate(stops, F.array(initial_state), forward_step, backtrack)


def _path(start: Column, ids: Column) -> Column:
    return F.struct(start.alias("start"), ids.alias("ids"))


def _concat_arrays(first: Column, second: Column) -> Column:
    """Concatenate two arrays. Inside a higher-order function this is much faster than `concat`."""
    return F.flatten(F.array(first, second))


def _add_cost(cost: Column, edge: Column, model: PieceModel) -> Column:
    if not model.is_bpe:
        return cost + F.coalesce(edge["cost"], F.lit(model.unknown_cost()))
    merges = F.transform(
        edge["cost"], lambda merge: merge + edge["start"] * MERGE_END_UNIT
    )
    return F.when(
        F.size(edge["cost"]) > 0, F.sort_array(_concat_arrays(merges, cost))
    ).otherwise(cost)


def _byte_fallback(position: Column, model: PieceModel) -> Column:
    """Encode an out-of-vocabulary character as the piece ids of its UTF-8 bytes."""
    hex_digits = F.hex(F.substring("word", position, 1))
    byte_ids = array_literal(model.byte_ids(), IntegerType())
    return F.transform(
        F.regexp_extract_all(hex_digits, F.lit(".."), 0),
        lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")],
    )
