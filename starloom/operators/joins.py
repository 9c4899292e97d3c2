"""Equi-joins that preserve parallelism when join keys are skewed."""

import functools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime.metrics import observe_totals
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions

# A skewed many-to-many key is split into tiles of about TILE_ROWS x TILE_ROWS row pairs.
TILE_ROWS = 500
TILES_PER_TASK = 40
MAX_TASKS = 200_000
MAX_BROADCAST_KEYS = 1_000_000
# Size, in 64-bit words, of the bitmap broadcast instead of the keys above MAX_BROADCAST_KEYS.
BITMAP_WORDS = 2**20


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join with an optional extra join condition.

    The result keeps the left side's key columns.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    matches = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    condition = functools.reduce(
        operator.and_, matches if where is None else [*matches, where]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with few rows per key.

    Null keys never match. Adaptive query execution (AQE) broadcasts the table if it is small at
    runtime, and otherwise splits the skewed partitions. Skew splitting requires the join to read
    directly from two shuffles, which a regular join to a table just grouped by the same key does
    not do; the null-safe comparison forces a new shuffle on both sides.
    """
    return join_null_safe(rows, table.dropna(subset=list(keys)), keys, how, where)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Eagerly materialize a narrow table and add a broadcast hint if its row count is small.

    AQE would detect this only after shuffling the other side of the join.
    """
    keys, is_small = _materialize_and_check_size(keys)
    return F.broadcast(keys) if is_small else keys


def _materialize_and_check_size(keys: DataFrame) -> tuple[DataFrame, bool]:
    keys, get_totals = observe_totals(keys, count=F.lit(1))
    return materialize(keys), get_totals()["count"] <= MAX_BROADCAST_KEYS


class SelectiveKeyFilter:
    """An eagerly materialized narrow table for highly selective joins on `key`.

    A small key set is broadcast directly. For a large one, a bitmap of key hashes is broadcast to
    filter out most unmatched rows before the shuffle. The join itself always compares the keys.
    """

    def __init__(self, table: DataFrame, key: str):
        self._key = key
        self._table, self._are_few = _materialize_and_check_size(table)

    def join(
        self, rows: DataFrame, how: Literal["inner", "left_semi"] = "inner"
    ) -> DataFrame:
        """Join `rows` to the table using null-safe equality. The key types must match."""
        if self._are_few:
            return join_null_safe(rows, F.broadcast(self._table), [self._key], how)
        key_hash = F.xxhash64(self._key)
        word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        bitmap = self._table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        is_set = (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(mask) != 0)
        candidates = rows.join(F.broadcast(bitmap), is_set, "left_semi")
        return join_null_safe(candidates, self._table, [self._key], how)


def join_left_chain(
    base: DataFrame, tables: Sequence[DataFrame], *keys: str
) -> DataFrame:
    """Left-join tables that each have one row per key, reusing the same partitioning.

    When column names conflict, the earliest table keeps the original name and the column from the
    n-th entry of `tables` (starting at 1) gets the suffix `_n`.
    """
    for index, table in enumerate(tables, 1):
        conflicts = [
            name for name in table.columns if name not in keys and name in base.columns
        ]
        renamed = table.withColumnsRenamed(
            {name: f"{name}_{index}" for name in conflicts}
        )
        base = base.join(renamed, list(keys), "left")
    return base


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def count_rows_per_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key across tables in one shuffle, returning one count column per table."""
    tagged = [
        rows.select(*keys, F.lit(name).alias("_table")) for name, rows in tables.items()
    ]
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    return union_all(tagged).groupBy(*keys).agg(*counts)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a null-safe inner join on keys that may have duplicates on both sides.

    Skewed keys are salted by `Tiling`; all others use a regular join. Pass each key's `left_rows`
    and `right_rows` as `key_counts` if they are cheaper to compute from other tables. Disable
    `may_broadcast` for exploded inputs, whose size Spark underestimates.
    """
    if key_counts is None:
        key_counts = count_rows_per_key(keys, left_rows=left, right_rows=right)
    salted_joins = []
    if tiling := Tiling.plan(key_counts, keys):
        salted_joins = [tiling.join(tiling.crowded(left), tiling.crowded(right))]
        left = tiling.uncrowded(left)
        right = tiling.uncrowded(right)
    regular_join = join_null_safe(
        left, right if may_broadcast else right.hint("merge"), keys
    )
    return union_all([regular_join, *salted_joins])


@dataclass(frozen=True)
class Tiling:
    """A salting plan that splits each skewed key of a many-to-many join into a grid of tiles.

    A key's output size is the product of its row counts, so a small input can account for most of
    the work. AQE measures only input sizes and misses this skew. Each left row is hashed to one
    band (grid row) and replicated across it, and each right row to one stripe (grid column) and
    replicated down it, so every pair is joined in exactly one tile.
    """

    keys: Sequence[str]
    grids: DataFrame
    tiles: int

    @staticmethod
    def exceeds_a_tile() -> Column:
        """Return a predicate for keys that `plan` may split; others can be filtered out first."""
        return F.greatest("left_rows", "right_rows") > TILE_ROWS

    @classmethod
    def plan(cls, key_counts: DataFrame, keys: Sequence[str]) -> "Tiling | None":
        """Plan grids for keys whose `left_rows` or `right_rows` exceed `TILE_ROWS`.

        Return None if no key needs splitting.
        """
        num_tiles = F.col("_bands") * F.col("_stripes")
        grids = key_counts.select(
            *keys,
            F.ceil(F.col("left_rows") / TILE_ROWS).alias("_bands"),
            F.ceil(F.col("right_rows") / TILE_ROWS).alias("_stripes"),
        )
        grids, get_totals = observe_totals(grids.filter(num_tiles > 1), tiles=num_tiles)
        tiling = cls(keys, materialize(grids), get_totals()["tiles"])
        return tiling if tiling.tiles else None

    def crowded(self, rows: DataFrame) -> DataFrame:
        """Return rows with skewed keys, adding the grid dimensions that `join` needs."""
        return join_null_safe(rows, self.grids, self.keys)

    def uncrowded(self, rows: DataFrame) -> DataFrame:
        """Return rows whose keys are not skewed."""
        return join_null_safe(rows, self.grids, self.keys, "left_anti")

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Perform a salted join of two DataFrames returned by `crowded`."""
        shuffle_partitions = get_shuffle_partitions(left.sparkSession)
        num_partitions = max(
            shuffle_partitions, min(MAX_TASKS, math.ceil(self.tiles / TILES_PER_TASK))
        )
        left_salted = self._copy_to_tiles(
            left, hashed_to="_bands", copied_to="_stripes"
        )
        right_salted = self._copy_to_tiles(
            right, hashed_to="_stripes", copied_to="_bands"
        )
        return (
            left_salted.repartition(num_partitions, "_tile")
            .join(
                right_salted.drop(*self.keys)
                .repartition(num_partitions, "_tile")
                .hint("merge"),
                "_tile",
            )
            .drop("_tile")
        )

    def _copy_to_tiles(
        self, rows: DataFrame, hashed_to: str, copied_to: str
    ) -> DataFrame:
        salted = (
            rows.withColumn(
                hashed_to, F.pmod(F.xxhash64(*rows.columns), F.col(hashed_to))
            )
            .withColumn(
                copied_to, F.explode(F.sequence(F.lit(0), F.col(copied_to) - 1))
            )
            .withColumn("_tile", F.struct(*self.keys, "_bands", "_stripes"))
            .drop("_bands", "_stripes")
        )
        # If the two `_tile` types differed even in nullability, the join would cast and reshuffle.
        tile_type = salted.schema["_tile"].dataType.toNullable()
        return salted.withColumn("_tile", F.col("_tile").cast(tile_type))
