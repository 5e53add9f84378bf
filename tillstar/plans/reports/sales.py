"""Sales reports by period and brand. Unless noted otherwise, reports use paid order lines, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index, month_start
from tillstar.functions.money import sum_or_zero
from tillstar.operators.conform import drop_incomplete
from tillstar.operators.skew import KeyProfile, skew_safe_join
from tillstar.plans.mart.orders import filter_positive_total, order_mean, order_totals
from tillstar.plans.reports.star import join_date_dimension, join_sku_dimension
from tillstar.schemas import LINE_AMOUNTS, ORDER_KEY

# An order gets the first band whose threshold exceeds its promotion as a percentage of its sales.
PROMOTION_BANDS = {"light": 5, "medium": 15}


def sales_summary(
    fact: DataFrame,
    dates: DataFrame,
    skus: DataFrame,
    group_cols: Sequence[str] = ("date_year", "date_month", "sku_brand"),
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Count lines and orders and sum the measures, grouped by any fact, date dimension or SKU dimension columns."""
    dim_cols = [name for name in group_cols if name not in fact.columns]
    joined = join_date_dimension(
        fact,
        dates,
        *[name for name in dim_cols if name in dates.columns],
        profile=profile,
    )
    joined = join_sku_dimension(
        joined,
        skus,
        *[name for name in dim_cols if name in skus.columns],
        profile=profile,
    )
    return joined.groupBy(*group_cols).agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        *[F.sum(name).alias(name) for name in (*LINE_AMOUNTS, "promotion")],
    )


def daily_sales_trend(lines: DataFrame, dates: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute zero-filled daily sales per brand, with rolling 7-day, year-to-date and week-ago values.

    Windows use range frames rather than row frames, so gaps in the date dimension do not widen them.
    """
    branded_skus = skus.dropna(subset="sku_brand")
    daily_sales = (
        join_sku_dimension(
            filter_positive_total(lines, "order_date"), branded_skus, "sku_brand"
        )
        .groupBy("sku_brand", F.col("order_date").alias("date_id"))
        .agg(F.sum("sales").alias("gross_sales"))
    )
    date_spine = dates.select("date_id", F.year("date_id").alias("year"))
    years = F.lit(
        [year for (year,) in date_spine.select("year").distinct().collect()]
    ).cast("array<int>")
    brand_dates = skew_safe_join(
        branded_skus.select("sku_brand")
        .distinct()
        .withColumn("year", F.explode(years)),
        date_spine,
        ["year"],
    )

    def sum_sales_over(partition_cols: list[str], start: int, end: int) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.unix_date("date_id"))
            .rangeBetween(start, end)
        )
        return F.sum("gross_sales").over(window)

    return (
        brand_dates.join(daily_sales, ["sku_brand", "date_id"], "left")
        .fillna(0, "gross_sales")
        .select(
            "sku_brand",
            "date_id",
            "gross_sales",
            sum_sales_over(["sku_brand"], -6, 0).alias("sales_7d"),
            sum_sales_over(["sku_brand", "year"], Window.unboundedPreceding, 0).alias(
                "sales_ytd"
            ),
            sum_sales_over(["sku_brand"], -7, -7).alias("sales_week_ago"),
        )
    )


def weekday_sales_profile(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute mean daily orders and sales per year and ``date_dayname`` as stored, including days without sales."""
    daily_totals = (
        filter_positive_total(lines, "order_date")
        .groupBy(F.col("order_date").alias("date_id"))
        .agg(
            F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales")
        )
    )
    day_count = F.count("*")
    total_orders = sum_or_zero("orders")
    total_sales = sum_or_zero("sales")
    return (
        dates.join(daily_totals, "date_id", "left")
        .groupBy("date_year", "date_dayname")
        .agg(
            day_count.alias("days"),
            total_orders.alias("orders"),
            total_sales.alias("gross_sales"),
            (total_orders / day_count).alias("orders_per_day"),
            (total_sales / day_count).alias("sales_per_day"),
        )
    )


def monthly_order_kpis(lines: DataFrame) -> DataFrame:
    """Count paid and unpaid orders per month, with revenue, shipping, mean value and customers for paid orders."""
    is_paid = F.coalesce("total", F.lit(0)) > 0
    customer_months = (
        order_totals(lines.dropna(subset=ORDER_KEY))
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(
            F.count_if(is_paid).alias("paid_orders"),
            F.count_if(~is_paid).alias("unpaid_orders"),
            sum_or_zero("total", where=is_paid).alias("revenue"),
            sum_or_zero("shipping_fee", where=is_paid).alias("shipping"),
        )
    )
    has_paid_orders = F.col("paid_orders") > 0
    first_month = F.min(F.when(has_paid_orders, F.col("order_month"))).over(
        Window.partitionBy("customer_id")
    )
    return (
        customer_months.withColumn("first_month", first_month)
        .groupBy("order_month")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("paid_orders", "unpaid_orders", "revenue", "shipping")
            ],
            F.count_if(has_paid_orders).alias("customers"),
            F.count_if(F.col("order_month") == F.col("first_month")).alias(
                "new_customers"
            ),
        )
        .withColumn("mean_order_value", F.try_divide("revenue", "paid_orders"))
    )


def brand_growth(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute monthly sales per brand with share, rank, and month-over-month and year-over-year ratios.

    Lines with an unknown or unbranded SKU are grouped under a null brand.
    """
    monthly_sales = (
        join_sku_dimension(
            filter_positive_total(lines, "order_date"), skus, "sku_brand", how="left"
        )
        .groupBy("sku_brand", month_start("order_date").alias("order_month"))
        .agg(sum_or_zero("sales").alias("gross_sales"))
    )
    month_window = Window.partitionBy("order_month")
    brand_window = Window.partitionBy("sku_brand").orderBy(month_index("order_month"))
    return monthly_sales.withColumns(
        {
            "share": F.try_divide(
                "gross_sales", F.sum("gross_sales").over(month_window)
            ),
            "month_ratio": F.try_divide(
                "gross_sales",
                F.sum("gross_sales").over(brand_window.rangeBetween(-1, -1)),
            ),
            "year_ratio": F.try_divide(
                "gross_sales",
                F.sum("gross_sales").over(brand_window.rangeBetween(-12, -12)),
            ),
            "sales_rank": F.rank().over(month_window.orderBy(F.desc("gross_sales"))),
        }
    )


def sales_by_brand_as_listed(lines: DataFrame, product_sheet: DataFrame) -> DataFrame:
    """Aggregate monthly sales by each SKU's brand as of the order date. The brand is null before the first listing.

    Sales and listings are each aggregated to one row per SKU and day, then unioned to forward-fill the brand.
    Window partition size is bounded by the number of dates, so best-selling SKUs do not cause skew.
    """
    listing_version = F.struct("uploaded_at", "row_id", "brand")
    brand_history = (
        drop_incomplete(product_sheet, ["sku_id", "brand"])
        .groupBy("sku_id", F.to_date("uploaded_at").alias("day"))
        .agg(F.max(listing_version)["brand"].alias("brand"))
    )
    daily_sales = (
        filter_positive_total(lines, "order_date")
        .groupBy("sku_id", F.col("order_date").alias("day"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales").alias("gross_sales"),
            F.sum("quantity").alias("units"),
        )
    )
    as_of_window = Window.partitionBy("sku_id").orderBy("day")
    return (
        daily_sales.unionByName(brand_history, allowMissingColumns=True)
        .withColumn(
            "listed_brand", F.last("brand", ignorenulls=True).over(as_of_window)
        )
        .dropna(subset="lines")
        .groupBy(month_start("day").alias("order_month"), "listed_brand")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("lines", "gross_sales", "units")
            ]
        )
    )


def promotion_depth(lines: DataFrame) -> DataFrame:
    """Aggregate paid orders by month and discount band, with promotion, sales, unit and return totals."""
    promotion = F.col("promotion")
    sales = F.col("sales")
    band = F.when(promotion < 0, "surcharge").when(promotion == 0, "none")
    for name, percent in PROMOTION_BANDS.items():
        band = band.when(promotion * 100 < sales * percent, name)
    return (
        order_totals(lines.dropna(subset=ORDER_KEY))
        .filter(promotion.isNotNull() & (sales > 0) & (order_mean("total") > 0))
        .groupBy(
            month_start("order_date").alias("order_month"),
            band.otherwise("deep").alias("band"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum(promotion).alias("promotion"),
            F.sum(sales).alias("gross_sales"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("return_q").alias("returned_units"),
        )
    )
