"""Load the line item fact table by joining the product and price feeds."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import parse_count
from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.dedupe import keep_first_per_key
from starloom.operators.joins import (
    SelectiveKeyFilter,
    Tiling,
    broadcast_if_small,
    join_many_to_many,
    union_all,
)
from starloom.operators.merging import find_new_rows
from starloom.operators.ordering import with_row_number, with_preceding_weight
from starloom.operators.pairing import pair_within_key
from starloom.operators.slicing import SLICE_COLUMN, SlicedTable, slice_table
from starloom.operators.validation import (
    filter_accepted_rows,
    cast_to_schema,
    flag_errors,
    flag_orphans,
    is_accepted,
    rejected_rows,
)
from starloom.runtime.metrics import observe_totals
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions
from starloom.sources.feeds import FeedRows, select_feed
from starloom.warehouse.schema import DIM_PRODUCT, FACT_LINE_ITEMS, FACT_ORDERS
from starloom.warehouse.store import SERIAL, LoadReport, Warehouse

# A pair uses its product line's source order columns; the price line's are kept under these aliases.
_PRICE_SOURCE_ALIASES = {name: f"price_{name}" for name in SOURCE_ORDER}
_PRICE_ORDER = tuple(_PRICE_SOURCE_ALIASES.values())
_PAIR_ORDER = (*SOURCE_ORDER, *_PRICE_ORDER)

COMPARED_ROWS_PER_TASK = 1_500_000
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class _LineStats:
    """Line counts computed once per load and reused by later steps.

    Attributes:
        by_slice: The output of `_count_lines_per_order`.
        unusual: One `by_slice` row for each order that has a validation error or is a hot key.
    """

    by_slice: DataFrame
    unusual: DataFrame
    lines: int
    pairs: int


def validate_lines(lines: DataFrame) -> DataFrame:
    """Cast order lines to the schema, rounding prices to cents and extracting quantity digits."""
    return cast_to_schema(lines, FACT_LINE_ITEMS.schema, {"quantity": parse_count})


def load_line_items(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Append the product/price line pairs whose order and product exist in the warehouse.

    The `pair_lines` option controls how lines are paired within an order.
    """
    products = select_feed(feeds, "line_item_data_products", "order_id", "product_id")
    prices = select_feed(
        feeds, "line_item_data_prices", "order_id", "price", "quantity"
    )
    load = (
        _load_paired_by_position
        if warehouse.options.pair_lines
        else _load_joined_by_order
    )
    return load(warehouse, validate_lines(products), validate_lines(prices))


def _load_paired_by_position(
    warehouse: Warehouse, products: DataFrame, prices: DataFrame
) -> LoadReport:
    """Load one row per order line, quarantining lines with no match in the other feed."""
    lines = (
        pair_within_key(products, prices, "order_id", "full")
        .withColumnsRenamed(
            {f"{name}_other": alias for name, alias in _PRICE_SOURCE_ALIASES.items()}
        )
        .withColumn("_no_product", F.isnull("source_row"))
        .withColumns(
            {
                name: F.coalesce(name, alias)
                for name, alias in _PRICE_SOURCE_ALIASES.items()
            }
        )
    )
    validated = flag_errors(
        lines,
        unpaired_price_line=F.col("_no_product"),
        unpaired_product_line=F.isnull("price_source_row"),
    )
    source_lines = union_all([products, prices])
    for parent in FACT_LINE_ITEMS.parents:
        validated = flag_orphans(
            validated, warehouse.read(parent), parent.key, keys_from=source_lines
        )
    return warehouse.append(FACT_LINE_ITEMS, validated, [*SOURCE_ORDER, "_no_product"])


def _load_joined_by_order(
    warehouse: Warehouse, products: DataFrame, prices: DataFrame
) -> LoadReport:
    """Load the many-to-many join of the feeds on `order_id`, where n lines produce n * n rows.

    The output is far larger than the input, so validation runs before the join: a pair is accepted
    if both its lines and its order are, and only orders with errors are joined with all columns.
    """
    order_keys = warehouse.keys(FACT_ORDERS)
    product_keys = warehouse.keys(DIM_PRODUCT)
    prices = prices.withColumnsRenamed(_PRICE_SOURCE_ALIASES)
    if dedupe_keys := warehouse.options.dedupe_on.get(FACT_LINE_ITEMS.name):
        # Use a single slice: slices are for numbering, which has to wait until after deduplication.
        sliced = SlicedTable(products.withColumn(SLICE_COLUMN, F.lit(0)), 1, ())
    else:
        sliced = slice_table(products, SOURCE_ORDER)
    products = flag_orphans(sliced.rows, product_keys, "product_id", keys_from=products)
    stats = _compute_line_stats(products, prices, order_keys)

    def build_new_rows(existing: DataFrame) -> DataFrame:
        valid_products = filter_accepted_rows(products)
        valid_prices = filter_accepted_rows(prices)
        if not dedupe_keys:
            return _number_all_pairs(
                replace(sliced, rows=valid_products), valid_prices, stats
            )
        unknown_orders = broadcast_if_small(
            stats.unusual.filter("_unknown").select("order_id")
        )
        valid_prices = valid_prices.join(unknown_orders, "order_id", "left_anti")
        return _number_new_pairs(
            valid_products.drop(SLICE_COLUMN),
            valid_prices,
            stats,
            existing,
            dedupe_keys,
        )

    rejected = _build_rejected_pairs(products.drop(SLICE_COLUMN), prices, stats.unusual)
    return warehouse.append_numbered(
        FACT_LINE_ITEMS, build_new_rows, rejected, stats.pairs, compression=_COMPRESSION
    )


def _compute_line_stats(
    products: DataFrame, prices: DataFrame, order_keys: DataFrame | None = None
) -> _LineStats:
    """Materialize the line counts and identify skewed orders and orders with validation errors."""
    counts, totals = observe_totals(
        _count_lines_per_order(products, prices, order_keys),
        lines=F.when(F.col("_is_first"), F.col("left_rows") + F.col("right_rows")),
        pairs=F.when(F.col("_is_first"), _pair_count()),
    )
    counts = materialize(counts, _COMPRESSION)
    invalid_or_skewed = counts.filter(
        F.col("_is_first") & (_has_error() | Tiling.exceeds_a_tile())
    )
    return _LineStats(
        counts,
        materialize(invalid_or_skewed, _COMPRESSION),
        totals()["lines"],
        totals()["pairs"],
    )


def _count_lines_per_order(
    products: DataFrame, prices: DataFrame, order_keys: DataFrame | None
) -> DataFrame:
    """Count the total and accepted product and price lines for each order.

    An order has one row per slice containing its product lines, with the slice's accepted count in
    `rows`. `_is_first` flags one row per order; `_unknown` flags orders missing from `order_keys`.
    """
    by_slice = _encode_order_key(products).groupBy("_order", SLICE_COLUMN)
    order_window = Window.partitionBy("_order")
    product_counts = by_slice.agg(
        F.count("*").alias("_lines"), F.count_if(is_accepted(products)).alias("rows")
    ).select(
        "_order",
        SLICE_COLUMN,
        "rows",
        F.sum("_lines").over(order_window).alias("left_rows"),
        F.sum("rows").over(order_window).alias("_good_products"),
        (F.col(SLICE_COLUMN) == F.min(SLICE_COLUMN).over(order_window)).alias(
            "_is_first"
        ),
    )
    flagged = prices.select("order_id", is_accepted(prices).alias("_good"))
    is_unknown = F.lit(False)
    if order_keys is not None:
        flagged = union_all([flagged, order_keys])
        is_unknown = F.expr("_order != '' AND _stored = 0")
    by_order = _encode_order_key(flagged).groupBy("_order")
    price_counts = by_order.agg(
        F.count("_good").alias("right_rows"),
        F.count_if("_good").alias("_good_prices"),
        F.count_if(F.isnull("_good")).alias("_stored"),
    )
    return _decode_order_key(
        product_counts.join(price_counts, "_order", "full")
        .fillna(0)
        .fillna(True, "_is_first")
        .filter("left_rows + right_rows > 0")
        .withColumn("_unknown", is_unknown)
        .withColumn("_good_prices", F.expr("IF(_unknown, 0, _good_prices)"))
        .drop("_stored")
    )


def _pair_count() -> Column:
    return F.col("left_rows") * F.col("right_rows")


def _has_error() -> Column:
    has_invalid_line = _pair_count() > F.col("_good_products") * F.col("_good_prices")
    return has_invalid_line | F.col("_unknown")


def _build_rejected_pairs(
    products: DataFrame, prices: DataFrame, line_counts: DataFrame
) -> DataFrame:
    """Build rejection records for pairs with an invalid line or an unknown order."""
    line_counts = line_counts.filter(_has_error())
    error_filter = SelectiveKeyFilter(
        line_counts.select("order_id", "_unknown"), "order_id"
    )
    products = error_filter.join(products)
    prices = error_filter.join(prices, "left_semi")
    pairs = join_many_to_many(products, prices, ["order_id"], line_counts)
    return rejected_rows(flag_errors(pairs, unknown_order_id=F.col("_unknown")))


def _reserve_ids(products: SlicedTable, line_counts: DataFrame) -> DataFrame:
    """Compute each accepted product line's id offset, `_ids_before`: the preceding pair count."""
    paired_counts = line_counts.filter("rows > 0 AND _good_prices > 0")
    weights = _encode_order_key(
        paired_counts.selectExpr(
            "order_id", SLICE_COLUMN, "rows", "_good_prices AS weight"
        )
    )
    lines = replace(products, rows=_encode_order_key(products.rows))
    with_offsets = with_preceding_weight(
        lines, "_ids_before", SOURCE_ORDER, weights, "_order"
    )
    return _decode_order_key(with_offsets).select(
        "order_id", "product_id", "_ids_before"
    )


def _number_all_pairs(
    sliced: SlicedTable, prices: DataFrame, stats: _LineStats
) -> DataFrame:
    """Join accepted lines and number the resulting pairs without shuffling or sorting the pairs.

    Each product line reserves one id per accepted price line of its order (`_good_prices` in
    `stats`) and is dropped if there are none. `SERIAL` is its id offset plus the price line's rank.
    """
    products = _reserve_ids(sliced, stats.by_slice)
    # An order without product lines has no pairs, but can still be too large for a window partition.
    tiling = Tiling.plan(
        stats.unusual.withColumn("left_rows", F.greatest("left_rows", F.lit(1))),
        ["order_id"],
    )
    skewed_pairs = []
    if tiling:
        skewed_prices = materialize(tiling.crowded(prices), _COMPRESSION)
        ranked_prices = with_row_number(
            skewed_prices, "_nth_price", _PRICE_ORDER, ["order_id"], start=1
        )
        skewed_pairs = [
            tiling.join(tiling.crowded(products), ranked_prices.drop(*_PRICE_ORDER))
        ]
        products, prices = tiling.uncrowded(products), tiling.uncrowded(prices)

    products, prices = _encode_order_key(products), _encode_order_key(prices)
    num_partitions = math.ceil(stats.lines / COMPARED_ROWS_PER_TASK)
    if num_partitions > get_shuffle_partitions(prices.sparkSession):
        products, prices = (
            side.repartition(num_partitions, "_order") for side in (products, prices)
        )
    price_rank = F.row_number().over(
        Window.partitionBy("_order").orderBy(*_PRICE_ORDER)
    )
    regular_pairs = products.join(prices.withColumn("_nth_price", price_rank), "_order")
    pairs = union_all([_decode_order_key(regular_pairs), *skewed_pairs])
    return pairs.withColumn(SERIAL, F.col("_ids_before") + F.col("_nth_price"))


def _number_new_pairs(
    products: DataFrame,
    prices: DataFrame,
    stats: _LineStats,
    existing: DataFrame,
    dedupe_keys: Sequence[str],
) -> DataFrame:
    """Like `_number_all_pairs`, but deduplicate on `dedupe_keys` and skip pairs in `existing`.

    Within an order, the first pair for a key consists of the first product line and first price
    line matching that key. Lines can therefore be deduplicated before the join fans out.
    """
    if "order_id" in dedupe_keys:
        row_count, tiling = _plan_comparison(
            stats.by_slice.filter("_is_first"), existing
        )
        if not row_count:
            return _number_distinct_pairs(products, prices, dedupe_keys)
        inputs, skewed_pairs = (products, prices, existing), []
        if tiling:
            skewed_inputs = (tiling.crowded(df).select(df.columns) for df in inputs)
            skewed_pairs = [_find_new_pairs_by_shuffle(*skewed_inputs, dedupe_keys)]
            inputs = map(tiling.uncrowded, inputs)
        new_pairs = union_all(
            [_find_new_pairs_by_order(*inputs, dedupe_keys, row_count), *skewed_pairs]
        )
    else:
        new_pairs = _find_new_pairs_by_shuffle(products, prices, existing, dedupe_keys)
    return with_row_number(
        materialize(new_pairs, _COMPRESSION), SERIAL, _PAIR_ORDER, start=1
    )


def _plan_comparison(
    line_counts: DataFrame, existing: DataFrame
) -> tuple[int, Tiling | None]:
    """Count the incoming lines and existing rows to compare, and plan tiling for skewed orders.

    The count is 0 if no order with accepted pairs has an existing row.
    """
    if existing.isEmpty():
        return 0, None
    existing_counts = (
        _encode_order_key(existing).groupBy("_order").agg(F.count("*").alias("_stored"))
    )
    line_counts, totals = observe_totals(
        _decode_order_key(
            _encode_order_key(line_counts).join(existing_counts, "_order", "full")
        ).fillna(0),
        compared=F.expr("left_rows + right_rows + _stored"),
        shared_orders=F.expr("_good_products > 0 AND _good_prices > 0 AND _stored > 0"),
    )
    # An order that is small in this load can still have too many existing rows for one task.
    min_side_rows = F.greatest(F.sqrt("_stored"), F.lit(1))
    side_counts = {
        name: F.greatest(name, min_side_rows) for name in ("left_rows", "right_rows")
    }
    tiling = Tiling.plan(line_counts.withColumns(side_counts), ["order_id"])
    return (totals()["compared"] if totals()["shared_orders"] else 0), tiling


def _deduplicate_lines(
    lines: DataFrame, dedupe_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    keys = ["order_id", *_get_side_identity_columns(dedupe_keys, lines)]
    return materialize(keep_first_per_key(lines, keys, order_by), _COMPRESSION)


def _number_distinct_pairs(
    products: DataFrame, prices: DataFrame, dedupe_keys: Sequence[str]
) -> DataFrame:
    """Number the first pair for each deduplication key, for orders with no existing rows."""
    sliced = slice_table(
        _deduplicate_lines(products, dedupe_keys, SOURCE_ORDER), SOURCE_ORDER
    )
    prices = _deduplicate_lines(prices, dedupe_keys, _PRICE_ORDER)
    return _number_all_pairs(sliced, prices, _compute_line_stats(sliced.rows, prices))


def _find_new_pairs_by_shuffle(
    products: DataFrame,
    prices: DataFrame,
    existing: DataFrame,
    dedupe_keys: Sequence[str],
) -> DataFrame:
    """Find new pairs by shuffling the join output. Works for any `dedupe_keys` and order size."""
    products = _deduplicate_lines(products, dedupe_keys, SOURCE_ORDER)
    prices = _deduplicate_lines(prices, dedupe_keys, _PRICE_ORDER)
    pairs = join_many_to_many(products, prices, ["order_id"])
    return find_new_rows(existing, pairs, dedupe_keys, _PAIR_ORDER)


def _find_new_pairs_by_order(
    products: DataFrame,
    prices: DataFrame,
    existing: DataFrame,
    dedupe_keys: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Find new pairs for non-skewed orders, shuffling the `row_count` input rows only once.

    Existing rows are co-partitioned with the incoming lines by order. Lines are deduplicated within
    each partition, and each product line collects its existing prices to exclude those pairs.
    """
    num_partitions = max(
        get_shuffle_partitions(existing.sparkSession),
        math.ceil(row_count / COMPARED_ROWS_PER_TASK),
    )
    product_key_cols = _get_side_identity_columns(dedupe_keys, products)
    price_key_cols = _get_side_identity_columns(dedupe_keys, prices)
    price_key = F.struct(F.lit(True).alias("_any"), *price_key_cols)
    value_cols = products.drop("order_id", *product_key_cols, *SOURCE_ORDER).columns
    union_inputs = [
        products.select(
            "order_id",
            *product_key_cols,
            F.struct(*SOURCE_ORDER, *value_cols).alias("_line"),
        ),
        existing.select("order_id", *product_key_cols, price_key.alias("_seen")),
    ]
    with_existing_prices = (
        _encode_order_key(union_all(union_inputs))
        .repartition(num_partitions, "_order")
        .groupBy("_order", *product_key_cols)
        .agg(F.min("_line").alias("_line"), F.collect_list("_seen").alias("_seen"))
        .filter(F.isnotnull("_line"))
        .select("_order", *product_key_cols, "_line.*", "_seen")
    )
    prices = _encode_order_key(prices).repartition(num_partitions, "_order")
    pairs = with_existing_prices.join(
        keep_first_per_key(prices, ["_order", *price_key_cols], _PRICE_ORDER), "_order"
    )
    return _decode_order_key(
        pairs.filter(~F.array_contains("_seen", price_key)).drop("_seen")
    )


def _get_side_identity_columns(
    dedupe_keys: Sequence[str], lines: DataFrame
) -> list[str]:
    """Return the deduplication columns present in `lines`, excluding the join key `order_id`."""
    return [
        name for name in lines.columns if name in dedupe_keys and name != "order_id"
    ]


def _encode_order_key(df: DataFrame) -> DataFrame:
    """Replace `order_id` with the non-null key `_order`, so joins can reuse its partitioning."""
    key = F.coalesce(F.concat(F.lit("="), "order_id"), F.lit(""))
    return df.withColumn("_order", key).drop("order_id")


def _decode_order_key(df: DataFrame) -> DataFrame:
    order_id = F.when(F.col("_order") != "", F.substr("_order", F.lit(2)))
    return df.withColumn("order_id", order_id).drop("_order")
