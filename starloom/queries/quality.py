"""Run data quality checks on the archived feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import DATE_FORMATS
from starloom.operators.dedupe import deduplicate_rows
from starloom.plans.load import load_tables
from starloom.quality import identities, integrity, reconciliation, repairs, values
from starloom.quality.notations import parse_date_columns
from starloom.queries.support import ArchivedFeeds, create_temp_warehouse
from starloom.runtime.scratch import new_scratch_path
from starloom.sources.archive import Archive
from starloom.warehouse.schema import DIM_CUSTOMER, DIM_MERCHANT, DIM_STAFF, FACT_ORDERS


def distinct_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order rows, keeping the first occurrence and the number of copies."""
    return deduplicate_rows(Archive(spark, data_dir)["order_data"])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in feeds whose target table has a primary key."""
    return integrity.find_primary_key_violations(Archive(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, product, campaign and user IDs that are missing from their parent feed."""
    return integrity.find_foreign_key_violations(Archive(spark, data_dir))


def check_order_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant, staff and customer IDs in loaded orders with no matching dimension row."""
    warehouse = create_temp_warehouse(spark, dated_orders=True)
    tables = [FACT_ORDERS, DIM_MERCHANT, DIM_STAFF, DIM_CUSTOMER]
    load_tables(warehouse, ArchivedFeeds(spark, data_dir), tables)
    return integrity.find_missing_order_dimensions(warehouse)


def parse_feed_dates(
    spark: SparkSession, data_dir: str, notations: Sequence[str] = tuple(DATE_FORMATS)
) -> DataFrame:
    """Parse the feeds' date strings with the first matching format and report the format used."""
    return parse_date_columns(Archive(spark, data_dir), notations)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows that pass and fail warehouse validation separately; return the rejected rows."""
    output_dir = new_scratch_path(spark, "screened")
    rejected_df = integrity.quarantine_feeds(
        spark, Archive(spark, data_dir), output_dir
    )
    return rejected_df.drop("raw_values", "raw_types")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each loader's rows before and after its joins to detect join fan-out."""
    return reconciliation.load_audit(Archive(spark, data_dir))


def pair_lines_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two line item feeds by row position to show where they are misaligned."""
    return reconciliation.compare_lines_by_position(Archive(spark, data_dir))


def line_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose line counts differ between feeds, and orders misaligned as a result."""
    return reconciliation.find_line_count_mismatches(Archive(spark, data_dir))


def order_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by which of the six order feeds contain them."""
    return reconciliation.compute_order_feed_coverage(Archive(spark, data_dir))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that lenient cleaning converts to null or to a different number."""
    return values.find_cleaning_losses(Archive(spark, data_dir))


def customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three customer feeds."""
    feed_names = ["user_data", "user_credit_card", "user_job"]
    return values.profile_columns(Archive(spark, data_dir), feed_names)


def customer_overwrite_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every customer attribute that an upsert overwrites, as the dimension keeps no history."""
    return values.build_overwrite_log(Archive(spark, data_dir)["user_data"], "user_id")


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that likely belong to the same person."""
    return identities.find_duplicate_candidates(Archive(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that are connected through shared cards or devices."""
    return identities.group_linked_accounts(Archive(spark, data_dir))


def near_miss_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for orphaned IDs that differ from a valid ID only in padding or case."""
    return repairs.suggest_id_corrections(Archive(spark, data_dir))


def late_file_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose values differ between incremental loads by delivery and a full reload."""
    return repairs.find_late_overwrites(Archive(spark, data_dir))


def line_join_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the default line item join inflates row counts and revenue, by order size."""
    return repairs.compute_line_join_inflation(Archive(spark, data_dir))
