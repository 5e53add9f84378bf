"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.mart.facts import validate_sales_by_sku
from tillstar.plans.reports import customers, drilldown, estimates, products, sales
from tillstar.sources.store import Store
from tillstar.sources.tables import read_table, read_tables


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order line fact table by year, month and brand. Inner joins replace the foreign key checks."""
    lines, dates, skus = read_tables(
        spark, data_dir, "order_lines", "stored_dates", "stored_skus"
    )
    fact = validate_sales_by_sku(lines)
    return sales.sales_summary(
        fact.screened.accepted, dates, skus, profile=fact.profile
    )


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drill-down totals across the time (year, month) and product (brand, listing) hierarchies."""
    return drilldown.sales_drilldown(
        *read_tables(spark, data_dir, "order_lines", "stored_dates", "stored_skus")
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and running totals per brand for every date in the date dimension."""
    return sales.daily_sales_trend(
        *read_tables(spark, data_dir, "order_lines", "stored_dates", "stored_skus")
    )


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily orders and sales per year and weekday."""
    return sales.weekday_sales_profile(
        *read_tables(spark, data_dir, "order_lines", "stored_dates")
    )


def monthly_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, cancellations, revenue and new customers per month."""
    return sales.monthly_order_kpis(read_table(spark, data_dir, "order_lines"))


def brand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's monthly sales with other brands and with prior periods."""
    return sales.brand_growth(
        *read_tables(spark, data_dir, "order_lines", "stored_skus")
    )


def sales_by_brand_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by each SKU's brand as of the order date."""
    return sales.sales_by_brand_as_listed(
        *read_tables(spark, data_dir, "order_lines", "product_sheet")
    )


def promotion_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid orders by month and discount band."""
    return sales.promotion_depth(read_table(spark, data_dir, "order_lines"))


def top_skus_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by gross sales for each brand and year."""
    return products.top_skus_per_brand(
        *read_tables(spark, data_dir, "order_lines", "stored_skus")
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by sales and assign ABC classes."""
    return products.sku_abc_classes(read_table(spark, data_dir, "order_lines"))


def item_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate of each listing and its brand."""
    return products.item_return_rates(
        *read_tables(spark, data_dir, "order_lines", "stored_skus")
    )


def sales_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a SKU's unit sales far exceed its trailing median."""
    return products.sales_spike_days(read_table(spark, data_dir, "order_lines"))


def sku_sales_gaps(
    spark: SparkSession, data_dir: str, report_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Find gaps of at least four weeks in each SKU's sales."""
    return products.sku_sales_gaps(
        read_table(spark, data_dir, "order_lines"), report_date
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that ever shared a listing, directly or transitively."""
    return products.product_families(read_table(spark, data_dir, "product_sheet"))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.customer_rfm(read_table(spark, data_dir, "order_lines"), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(read_table(spark, data_dir, "order_lines"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs frequently bought together, for cross-selling."""
    return customers.basket_pairs(read_table(spark, data_dir, "order_lines"))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four SKUs."""
    return customers.frequent_bundles(read_table(spark, data_dir, "order_lines"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct customers per brand from stored HyperLogLog sketches."""
    store = Store.scratch(spark, "sketches")
    estimates.store_customer_sketches(
        store, *read_tables(spark, data_dir, "order_lines", "stored_skus")
    )
    return estimates.estimate_distinct_customers(store.read("customer_sketches"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return estimates.estimate_order_value_quantiles(
        read_table(spark, data_dir, "order_lines")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent SKUs per quarter with their estimated line counts."""
    return estimates.estimate_best_sellers(read_table(spark, data_dir, "order_lines"))
