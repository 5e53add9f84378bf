"""Forecast each customer's repeat purchase probability and expected sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_or_zero
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.session import materialize

# Half-lives of the exponentially decayed visit counts. Using several captures declining visit frequency.
HALF_LIFE_DAYS = (30, 90, 270)
# Weight of the prior, in visits, that smooths a customer's sales per visit toward the shop average.
PRIOR_VISITS = 3
REG_PARAM = 0.001


def forecast_customer_value(
    lines: DataFrame, start: date, horizon_days: int = 92
) -> DataFrame:
    """Predict ``buy_probability`` and ``expected_sales`` over the ``horizon_days`` beginning at ``start``.

    Returns one row per customer with a purchase before ``start``. The model is trained on the previous period, whose
    outcomes are known, and uses no data from ``start`` onward. The probability comes from a logistic regression on
    visit recency and frequency. Returning customers are assumed to keep their recent visit rate and average spend.
    ``bought`` and ``actual_sales`` hold the observed outcomes, where available.
    """
    paid_lines = filter_positive_total(lines, "customer_id", "order_date")
    visits = materialize(
        paid_lines.groupBy("customer_id", "order_date").agg(
            sum_or_zero("sales").alias("sales")
        )
    )
    train_df = materialize(
        _build_customer_features(visits, start - timedelta(horizon_days), horizon_days)
    )
    forecast_df = _build_customer_features(visits, start, horizon_days)

    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        probability = F.lit(0.5 if positive_rate is None else positive_rate)
    else:
        model = LogisticRegression(regParam=REG_PARAM, maxIter=30).fit(train_df)
        train_df = model.transform(train_df)
        forecast_df = model.transform(forecast_df)
        probability = vector_to_array("probability")[1]

    prior_mean = (
        visits.filter(F.col("order_date") < F.lit(start))
        .agg(F.sum("sales") / F.count("*"))
        .first()[0]
        or 0.0
    )
    sales_per_visit = F.greatest(
        (F.col("spent") + PRIOR_VISITS * prior_mean) / (F.col("visits") + PRIOR_VISITS),
        F.lit(0.0),
    )
    raw_forecast = (
        probability * F.col("pace") / -F.expm1(-F.col("pace")) * sales_per_visit
    )
    calibration_factor = train_df.agg(
        F.try_divide(F.sum("actual_sales"), F.sum(raw_forecast))
    ).first()[0]
    expected_sales = raw_forecast * (
        1.0 if calibration_factor is None else max(calibration_factor, 0.0)
    )
    predictions = {
        "buy_probability": F.round(probability, 6),
        "expected_sales": F.round(expected_sales, 2),
    }
    return forecast_df.withColumns(predictions).select(
        "customer_id", "bought", "actual_sales", *predictions
    )


def _build_customer_features(
    visits: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Build customer features from visits before ``start`` and labels from the next ``horizon_days``."""
    age_days = F.date_diff(F.lit(start), "order_date")
    in_history = age_days > 0
    in_horizon = age_days.between(1 - horizon_days, 0)

    def decayed_count(half_life: int) -> Column:
        # Sum the weights as decimals so the result does not depend on row order.
        return F.sum(
            F.when(in_history, F.pow(0.5, age_days / half_life)).cast("decimal(8,7)")
        ).cast("double")

    frequency = F.count_if(in_history)
    recency = F.min(F.when(in_history, age_days))
    tenure = F.max(F.when(in_history, age_days))
    overdue_ratio = recency * frequency / (tenure - recency + horizon_days)
    features = [
        F.log1p(metric)
        for metric in (
            frequency,
            recency,
            tenure,
            overdue_ratio,
            *map(decayed_count, HALF_LIFE_DAYS),
        )
    ]
    customers = visits.groupBy("customer_id").agg(
        frequency.alias("visits"),
        sum_or_zero("sales", where=in_history).alias("spent"),
        (frequency * horizon_days / (tenure + horizon_days)).alias("pace"),
        F.array(*features, recency / horizon_days).alias("features"),
        F.bool_or(in_horizon).alias("bought"),
        sum_or_zero("sales", where=in_horizon).alias("actual_sales"),
    )
    existing_customers = customers.filter(F.col("visits") > 0)
    return existing_customers.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("bought").cast("double"),
        }
    )
