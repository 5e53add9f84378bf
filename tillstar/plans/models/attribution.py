"""Estimate incremental sales from influencer posts using difference-in-differences.

A SKU is exposed for a fixed number of days from each post that mentions it. Its counterfactual sales are its
sales per unit of shop traffic on baseline days, multiplied by the traffic on the exposed day. Daily traffic is
measured on the SKUs that are unexposed that day (the control group). Seasonality, weekday, campaigns and
shop-wide coupons affect both groups equally and cancel out. SKU-level discounts do not, so baseline days are
restricted to nearby unexposed days on which the SKU had a similar price.

This is an observational estimate: any other event affecting the SKU at the same time is attributed to the post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.operators.skew import skew_safe_join
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.plans.social.influence import extract_sku_mentions
from tillstar.session import materialize

# Ratio between consecutive log-scale price buckets. Prices in the same bucket are treated as equal.
PRICE_BUCKET_RATIO = 1.1


def attribute_sales_to_influencers(
    scraped_posts: DataFrame,
    lines: DataFrame,
    skus: DataFrame,
    effect_days: int = 7,
    baseline_days: int = 56,
) -> DataFrame:
    """Estimate observed, expected and incremental sales for each influencer who mentioned a SKU.

    ``mentions`` counts (post, SKU) pairs, and ``exposed_days`` counts (SKU, day) pairs with an active post.
    ``estimated_days`` counts the subset with traffic, a baseline day and a sale. ``observed_sales`` and
    ``expected_sales`` are summed over that subset, splitting each day equally among its active posts.
    ``extra_sales`` is their difference, and ``standard_error`` is its approximate standard error. All four are
    null if no day could be estimated.
    """
    mentions = materialize(
        extract_sku_mentions(scraped_posts.filter(F.col("influencer") != ""), skus)
    )
    exposures = mentions.select(
        "sku_id", "influencer", _explode_day_range("posted_on", 0, effect_days)
    )
    exposures = materialize(exposures.groupBy("sku_id", "day", "influencer").count())
    paid_lines = filter_positive_total(lines, "order_date").filter(
        (F.col("sales") > 0) & (F.col("quantity") > 0)
    )
    observations = _build_daily_observations(
        paid_lines.withColumn("day", F.unix_date("order_date")),
        mentions,
        effect_days,
        baseline_days,
    )
    effects = _add_expected_sales(observations, effect_days, baseline_days)

    weight = F.col("count") / F.col("posts")
    attributed = (
        skew_safe_join(exposures, effects, ["sku_id", "day"], "left")
        .groupBy("influencer")
        .agg(
            F.count("*").alias("exposed_days"),
            F.count("expected").alias("estimated_days"),
            F.sum(weight * F.col("sales")).alias("observed_sales"),
            F.sum(weight * F.col("expected")).alias("expected_sales"),
            F.sum(weight * (F.col("sales") - F.col("expected"))).alias("extra_sales"),
            F.sqrt(F.sum(weight * weight * F.col("variance"))).alias("standard_error"),
        )
    )
    return (
        mentions.groupBy("influencer")
        .agg(F.count("*").alias("mentions"))
        .join(attributed, "influencer")
    )


def _explode_day_range(date_col: str, start_offset: int, end_offset: int) -> Column:
    return F.explode(
        F.sequence(
            F.unix_date(date_col) + start_offset, F.unix_date(date_col) + end_offset - 1
        )
    ).alias("day")


def _build_daily_observations(
    paid_lines: DataFrame, mentions: DataFrame, effect_days: int, baseline_days: int
) -> DataFrame:
    """Return sales and shop traffic per mentioned SKU and day around its posts, including days it did not sell."""
    is_active = (F.col("day") - F.unix_date("posted_on")).between(0, effect_days - 1)
    observations = (
        mentions.groupBy("sku_id", "posted_on")
        .count()
        .select(
            "*",
            _explode_day_range(
                "posted_on", -baseline_days, effect_days + baseline_days
            ),
        )
        .groupBy("sku_id", "day")
        .agg(F.sum(F.when(is_active, F.col("count")).otherwise(0)).alias("posts"))
    )
    sku_sales = (
        skew_safe_join(
            paid_lines, mentions.select("sku_id").distinct(), ["sku_id"], "left_semi"
        )
        .groupBy("sku_id", "day")
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales").alias("sales"),
            F.sum(F.pow("sales", 2)).alias("squares"),
            F.floor(
                F.log(PRICE_BUCKET_RATIO, F.sum("sales") / F.sum("quantity"))
            ).alias("price"),
        )
    )
    # Tables with one row per day are bounded by the date range, so they are safe to broadcast.
    shop_totals = F.broadcast(
        paid_lines.groupBy("day").agg(F.count("*").alias("shop_lines"))
    )
    observations = observations.join(sku_sales, ["sku_id", "day"], "left").fillna(
        0, ["lines", "sales", "squares"]
    )
    observations = materialize(observations.join(shop_totals, "day"))
    return observations.join(
        F.broadcast(_estimate_baseline_traffic(observations)), "day"
    )


def _estimate_baseline_traffic(observations: DataFrame) -> DataFrame:
    """Estimate the shop's daily line count without posts: unexposed SKUs' lines divided by their usual share."""
    is_exposed = F.col("posts") > 0
    sku_window = Window.partitionBy("sku_id")
    share = F.try_divide(
        *[
            F.sum(F.when(~is_exposed, F.col(name))).over(sku_window)
            for name in ("lines", "shop_lines")
        ]
    )
    control_lines = F.max("shop_lines") - sum_or_zero("lines", where=is_exposed)
    control_share = 1 - sum_or_zero("share", where=is_exposed)
    traffic = F.when(control_share > 0, control_lines / control_share).alias("traffic")
    return (
        observations.withColumn("share", share)
        .groupBy("day")
        .agg(traffic)
        .filter("traffic > 0")
    )


def _add_expected_sales(
    observations: DataFrame, effect_days: int, baseline_days: int
) -> DataFrame:
    """Return exposed days that have a baseline, adding ``expected`` sales and the ``variance`` of the lift."""
    sku_window = Window.partitionBy("sku_id").orderBy("day")
    unbounded_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_price = F.coalesce(
        F.last("price", True).over(sku_window),
        F.first("price", True).over(unbounded_window),
    )

    def baseline_sum(amount: Column) -> Column:
        baseline_window = (
            Window.partitionBy("sku_id", "price")
            .orderBy("day")
            .rangeBetween(-baseline_days, baseline_days)
        )
        return F.sum(F.when(F.col("posts") == 0, amount)).over(baseline_window)

    weight = F.try_divide("traffic", baseline_sum(F.col("traffic")))
    sum_squares = baseline_sum(F.col("squares"))
    estimates = {
        "expected": weight * baseline_sum(F.col("sales")),
        # Variance of the day's sales, floored at its expected level, plus the variance of the baseline. A post's
        # exposed days share a baseline, so those errors are correlated and the term is scaled by effect_days.
        "variance": F.greatest("squares", weight * sum_squares)
        + effect_days * weight * weight * sum_squares,
    }
    estimated = observations.withColumn("price", filled_price).withColumns(estimates)
    # A SKU with no sales on either the exposed day or its baseline days may not have been available.
    return estimated.filter((F.col("posts") > 0) & (F.col("variance") > 0))
