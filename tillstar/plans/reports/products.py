"""Sales reports by SKU and listing, based on paid order lines, including duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.operators.conform import drop_incomplete
from tillstar.operators.graphs import connected_components
from tillstar.operators.ranking import top_n_per_group, with_running_totals
from tillstar.operators.skew import skew_safe_join, with_group_totals
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.session import materialize

# A SKU gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked SKUs.
ABC_PERCENTS = {"A": 80, "B": 95}


def daily_units(lines: DataFrame) -> DataFrame:
    """Sum the ``units`` on paid lines per SKU and ``order_date``."""
    paid_lines = filter_positive_total(lines, "sku_id", "order_date")
    return paid_lines.groupBy("sku_id", "order_date").agg(
        sum_or_zero("quantity").alias("units")
    )


def top_skus_per_brand(lines: DataFrame, skus: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` SKUs by gross sales for each brand and year."""
    yearly_sales = (
        filter_positive_total(lines, "order_date")
        .groupBy("sku_id", F.year("order_date").alias("order_year"))
        .agg(
            sum_or_zero("sales").alias("gross_sales"),
            sum_or_zero("quantity").alias("units"),
        )
        .join(skus.dropna(subset="sku_brand"), "sku_id")
    )
    top_skus = top_n_per_group(
        yearly_sales,
        ["order_year", "sku_brand"],
        [F.desc("gross_sales"), "sku_id"],
        top_n,
    )
    return top_skus.select(
        "order_year",
        "sku_brand",
        "position",
        "sku_id",
        "sku_name",
        "gross_sales",
        "units",
    )


def sku_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank SKUs with positive sales and compute their cumulative sales share and ABC class."""
    sales = F.col("gross_sales")
    totals = (
        filter_positive_total(lines, "sku_id")
        .groupBy("sku_id")
        .agg(F.sum("sales").alias("gross_sales"))
    )
    ranked = with_running_totals(
        totals.filter(sales > 0),
        [sales.desc(), "sku_id"],
        {"position": F.lit(1), "reached": sales},
    )
    preceding_sales = F.col("reached") - sales
    total_sales = F.col("reached_of_all")
    classes = [
        F.when(preceding_sales * 100 < total_sales * percent, name)
        for name, percent in ABC_PERCENTS.items()
    ]
    return ranked.select(
        "sku_id",
        "gross_sales",
        "position",
        (F.col("reached") / total_sales).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def item_return_rates(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute each listing's return rate, its brand's return rate and the sales value of its returned units."""
    returned_value = F.col("sales").cast("long") * F.col("return_q") / F.col("quantity")
    measures = {
        "units": F.col("quantity"),
        "returned_units": F.col("return_q"),
        "returned_value": returned_value,
    }
    listing_totals = materialize(
        filter_positive_total(lines)
        .filter(F.col("quantity") > 0)
        .groupBy("sku_id")
        .agg(*[sum_or_zero(measure).alias(name) for name, measure in measures.items()])
        .join(skus, "sku_id")
        .groupBy("sku_brand", "item_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    brand_aggs = {
        "brand_units": F.sum("units"),
        "brand_returns": F.sum("returned_units"),
    }
    return with_group_totals(listing_totals, ["sku_brand"], brand_aggs).select(
        "sku_brand",
        "item_id",
        "units",
        "returned_units",
        (F.col("returned_units") / F.col("units")).alias("return_rate"),
        (F.col("brand_returns") / F.col("brand_units")).alias("brand_return_rate"),
        "returned_value",
    )


def sales_spike_days(
    lines: DataFrame, window_days: int = 28, min_units: int = 10, factor: float = 3
) -> DataFrame:
    """Find days when a SKU's units exceed ``factor`` times its trailing median. Days without sales count as zero."""
    trailing_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-window_days, -1)
    )
    sorted_units = F.sort_array(
        F.concat(
            "recent",
            F.array_repeat(F.lit(0).cast("long"), window_days - F.size("recent")),
        )
    )
    return (
        daily_units(lines)
        .withColumn("recent", F.collect_list("units").over(trailing_window))
        .filter(F.col("units") >= min_units)
        .withColumn(
            "usual_units",
            (sorted_units[(window_days - 1) // 2] + sorted_units[window_days // 2]) / 2,
        )
        .filter(F.col("units") > factor * F.col("usual_units"))
        .drop("recent")
    )


def sku_sales_gaps(
    lines: DataFrame, report_date: date, min_days: int = 28
) -> DataFrame:
    """Find sales gaps of at least ``min_days`` after a SKU's first sale, which suggest stock-outs or dead stock."""
    end_date = F.lit(report_date)
    paid_lines = filter_positive_total(lines, "sku_id").filter(
        F.col("order_date") <= end_date
    )
    next_sale_date = F.lead("order_date").over(
        Window.partitionBy("sku_id").orderBy("order_date")
    )
    return (
        paid_lines.select("sku_id", "order_date")
        .distinct()
        .select(
            "sku_id",
            F.date_add("order_date", 1).alias("gap_start"),
            F.coalesce(F.date_sub(next_sale_date, 1), end_date).alias("gap_end"),
        )
        .withColumns(
            {
                "gap_days": F.date_diff("gap_end", "gap_start") + 1,
                "still_open": F.col("gap_end") == end_date,
            }
        )
        .filter(F.col("gap_days") >= min_days)
    )


def product_families(product_sheet: DataFrame) -> DataFrame:
    """Group SKUs that ever shared a listing, directly or transitively. The minimum SKU ID is the family ID.

    Connected components run on a graph with listings as vertices and the few SKUs that changed listing as edges.
    This graph is much smaller than one with SKUs as vertices.
    """
    sku_listings = materialize(
        drop_incomplete(product_sheet.select("sku_id", "item_id")).distinct()
    )
    sku_listings = with_group_totals(
        sku_listings, ["sku_id"], {"home": F.min("item_id")}
    )
    components = connected_components(sku_listings.select("item_id", "home")).toDF(
        "item_id", "root"
    )

    canonical_listings = sku_listings.filter(F.col("item_id") == F.col("home"))
    joined = skew_safe_join(canonical_listings, components, ["item_id"], "left")
    sku_roots = materialize(
        joined.select("sku_id", F.coalesce("root", "item_id").alias("root"))
    )
    with_counts = skew_safe_join(
        sku_roots, components.groupBy("root").count(), ["root"], "left"
    )
    families = with_group_totals(
        with_counts,
        ["root"],
        {"family_id": F.min("sku_id"), "family_skus": F.count("*")},
    )
    item_count = F.coalesce("count", F.lit(0)) + 1
    return families.select(
        "sku_id", "family_id", "family_skus", item_count.alias("family_items")
    )
