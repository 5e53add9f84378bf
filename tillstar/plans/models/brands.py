"""Infer missing product brands from product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cells import is_missing
from tillstar.functions.text import words
from tillstar.operators.conform import drop_incomplete
from tillstar.operators.skew import skew_safe_join
from tillstar.session import materialize

# Votes are weighted by reliability raised to this power, so one strong feature outweighs many weak ones.
WEIGHT_EXPONENT = 6


def suggest_missing_brands(product_sheet: DataFrame) -> DataFrame:
    """Return a ``suggested_brand`` and ``confidence`` for each row that has a name but no brand.

    The features of a name are its unigrams, its bigrams and the full name. Each feature predicts the most frequent
    brand among the branded rows containing it, with that brand's smoothed share as its reliability. The brand is
    chosen by weighted vote, and the confidence is the highest reliability among the features that voted for it.
    Names with no known features fall back to the most frequent brand overall, with confidence 0.
    """
    branded = drop_incomplete(product_sheet, ["sku_name", "brand"])
    unbranded = drop_incomplete(product_sheet, ["sku_name"]).filter(
        is_missing(F.col("brand"))
    )
    most_frequent = (
        branded.groupBy("brand").count().orderBy(F.desc("count"), "brand").first()
    )

    top_brand = F.max(F.struct("rows", "brand"))
    feature_stats = materialize(
        _explode_name_features(
            branded.groupBy("sku_name", "brand").agg(F.count("*").alias("rows"))
        )
        .groupBy("clue", "brand")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("clue")
        .agg(
            top_brand["brand"].alias("brand"),
            (top_brand["rows"] / (F.sum("rows") + 1)).alias("reliability"),
        )
    )
    predictions = (
        skew_safe_join(
            _explode_name_features(unbranded.select("sku_name").distinct()),
            feature_stats,
            ["clue"],
        )
        .groupBy("sku_name", "brand")
        .agg(
            F.sum(F.pow("reliability", WEIGHT_EXPONENT)).alias("votes"),
            F.max("reliability").alias("confidence"),
        )
        .groupBy("sku_name")
        .agg(
            F.max(F.struct(F.round("votes", 9), "brand", "confidence")).alias("winner")
        )
    )
    return skew_safe_join(unbranded, predictions, ["sku_name"], "left").select(
        "row_id",
        "sku_id",
        "sku_name",
        F.coalesce("winner.brand", F.lit(most_frequent and most_frequent.brand)).alias(
            "suggested_brand"
        ),
        F.coalesce("winner.confidence", F.lit(0.0)).alias("confidence"),
    )


def _explode_name_features(df: DataFrame) -> DataFrame:
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    )
    features = F.array_distinct(F.concat("words", bigrams, F.array("sku_name")))
    return df.withColumn("words", words(F.col("sku_name"))).select(
        *df.columns, F.explode(features).alias("clue")
    )
