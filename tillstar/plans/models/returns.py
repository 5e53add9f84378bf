"""Predict which order lines will be returned."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import words
from tillstar.operators.skew import KeyProfile
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.plans.reports.star import join_sku_dimension
from tillstar.session import materialize

NUM_HASH_FEATURES = 2**14
REG_PARAM = 0.02
MAX_ITERATIONS = 20


def predict_return_risk(lines: DataFrame, skus: DataFrame, since: date) -> DataFrame:
    """Predict the return probability of each paid line from ``since`` onward, training on earlier lines.

    The logistic regression uses only features known at the time of sale: the product's brand, id prefix and
    name, and the line's price and quantity. Equivalent lines are aggregated into weighted examples before training.
    """
    paid_lines = filter_positive_total(lines, "order_date", "return_q")
    labelled_lines = paid_lines.select(
        "line_id",
        "sku_id",
        F.round(F.log2(F.try_divide("sales", "quantity")))
        .cast("int")
        .alias("price_class"),
        (F.col("quantity") > 1).alias("several"),
        (F.col("return_q") > 0).alias("returned"),
        (F.col("order_date") < F.lit(since)).alias("past"),
    ).distinct()
    products = skus.withColumn(
        "name_words",
        F.filter(words(F.col("sku_name")), lambda word: ~word.rlike("[0-9]")),
    )
    profile = KeyProfile(paid_lines)

    def with_features(df: DataFrame) -> DataFrame:
        enriched = join_sku_dimension(
            df, products, "sku_brand", "name_words", how="left", profile=profile
        )
        hashing_tf = HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        )
        return hashing_tf.transform(enriched.withColumn("traits", _feature_tokens()))

    train_df = materialize(
        labelled_lines.filter("past")
        .groupBy("sku_id", "price_class", "several", "returned")
        .count()
    )
    scoring_df = labelled_lines.filter(~F.col("past"))
    classes = [
        float(returned)
        for (returned,) in train_df.select("returned").distinct().collect()
    ]
    if len(classes) < 2:
        return scoring_df.select(
            "line_id", "returned", F.lit(max(classes, default=0.0)).alias("risk")
        )

    regression = LogisticRegression(
        weightCol="count", regParam=REG_PARAM, maxIter=MAX_ITERATIONS
    )
    model = regression.fit(
        with_features(train_df).withColumn("label", F.col("returned").cast("double"))
    )
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(with_features(scoring_df)).select(
        "line_id", "returned", risk.alias("risk")
    )


def _feature_tokens() -> Column:
    categorical_features = {
        "kind": F.regexp_extract("sku_id", r"\A\p{L}*", 0),
        "brand": F.col("sku_brand"),
        "price": F.col("price_class"),
        "several": F.col("several"),
    }
    tokens = F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in categorical_features.items()
        ]
    )
    return F.concat(tokens, F.coalesce("name_words", F.array()))
