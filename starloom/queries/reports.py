"""Build business reports from the archived feeds."""

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import loading
from starloom.queries.support import create_temp_table
from starloom.reports import baskets, customers, estimates, fulfilment, pricing, sales
from starloom.sources.archive import Archive


def order_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide row per order with its customer, merchant, delay, value and campaign usage."""
    mart = create_temp_table(spark, "order_summary")
    mart.replace(sales.order_summary(Archive(spark, data_dir)))
    return mart.read()


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and units by month and product type, with subtotals and a grand total."""
    return sales.monthly_revenue(Archive(spark, data_dir))


def top_products_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products of each type by revenue."""
    return sales.rank_top_products(Archive(spark, data_dir))


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's uptake, attributed revenue and discount cost."""
    return sales.campaign_results(Archive(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the validity period of each catalogue price."""
    return pricing.build_price_history(Archive(spark, data_dir))


def charged_versus_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line item's price with the catalogue price as of the row's arrival."""
    return pricing.charged_versus_list_price(Archive(spark, data_dir))


def merchant_delay_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merchant by the frequency and duration of its order delays."""
    return fulfilment.build_merchant_scorecard(Archive(spark, data_dir))


def staff_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and merchants per staff member, ranked within each job level."""
    staff_df = loading.load_dim_staff(spark, data_dir)
    return fulfilment.staff_workload(Archive(spark, data_dir), staff_df)


def orders_in_transit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-transit and overdue orders for each trading day."""
    return fulfilment.orders_in_transit(Archive(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime order count and revenue, ranked by revenue."""
    return customers.customer_value(Archive(spark, data_dir))


def customer_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, buyers and orders by country, account type and job level, with subtotals."""
    return customers.build_segment_cube(Archive(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first order month."""
    return customers.compute_cohort_retention(Archive(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together and compute their lift."""
    return baskets.compute_pair_affinity(Archive(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products ordered together."""
    return baskets.frequent_product_sets(Archive(spark, data_dir))


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per product."""
    return estimates.buyers_per_product(Archive(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of order value for each month."""
    return estimates.estimate_order_value_quantiles(Archive(spark, data_dir))


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among the feeds' product, merchant, customer and campaign IDs."""
    return estimates.find_dominant_ids(Archive(spark, data_dir))
