"""Load pipelines: dimensions and orders first, then the fact tables that reference them."""

from collections.abc import Sequence

from starloom.runtime.concurrency import map_concurrently
from starloom.sources.feeds import FeedRows
from starloom.warehouse import dimensions, facts, line_items
from starloom.warehouse.schema import DIMENSIONS, FACTS, TABLES, TableSpec
from starloom.warehouse.store import LoadReport, Warehouse

_LOADERS = {
    "dim_product": dimensions.load_products,
    "dim_customer": dimensions.load_customers,
    "dim_merchant": dimensions.load_merchants,
    "dim_staff": dimensions.load_staff,
    "dim_campaign": dimensions.load_campaigns,
    "fact_orders": facts.load_orders,
    "fact_campaign_transactions": facts.load_campaign_transactions,
    "fact_line_items": line_items.load_line_items,
}


def load_tables(
    warehouse: Warehouse, feeds: FeedRows, tables: Sequence[TableSpec] = TABLES
) -> list[LoadReport]:
    """Load parent tables before child tables, committing each table separately.

    Tables already committed under the warehouse's `run_id` are skipped, so rerunning resumes an
    interrupted run. Independent tables load concurrently, except in strict mode, where the first
    failure leaves all later tables untouched.
    """

    def load_table(spec: TableSpec) -> LoadReport:
        return warehouse.finished_load(spec) or _LOADERS[spec.name](warehouse, feeds)

    parents = [spec for spec in tables if not spec.parents]
    children = [spec for spec in tables if spec.parents]
    if warehouse.options.strict:
        return [load_table(spec) for spec in parents + children]
    reports = map_concurrently(warehouse.spark, load_table, parents)
    return reports + map_concurrently(warehouse.spark, load_table, children)


def load_dimensions(warehouse: Warehouse, feeds: FeedRows) -> list[LoadReport]:
    """Load products, customers, merchants, staff and campaigns."""
    return load_tables(warehouse, feeds, DIMENSIONS)


def load_facts(warehouse: Warehouse, feeds: FeedRows) -> list[LoadReport]:
    """Load orders, then campaign offers and line items. Requires loaded products and campaigns."""
    return load_tables(warehouse, feeds, FACTS)
