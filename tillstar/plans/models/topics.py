"""Topic modelling for post captions."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import words
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.skew import repartition_if_small
from tillstar.plans.social.posts import TRUNCATION_SUFFIXES
from tillstar.session import materialize

# All terms are hashed into this many features, so no vocabulary has to fit in memory.
NUM_HASH_FEATURES = 1 << 15
# Shrinkage for rare terms: a term that appears in exactly this many posts gets half its IDF weight.
EVIDENCE_POSTS = 5
NUM_LABEL_TERMS = 8
NO_TOPIC = -1


def assign_caption_topics(
    scraped_posts: DataFrame, topics: int = 24, seed: int = 1
) -> DataFrame:
    """Assign each post to a ``topic``, labelled with that topic's most distinctive terms (``topic_terms``).

    Posts with non-empty captions are deduplicated by influencer and caption, keeping the lowest ``sighting_id``.
    Captions are short and single-topic, so their hashed TF-IDF vectors are clustered by cosine distance; this gave
    purer topics than LDA and ran faster. Posts with no distinguishing terms get topic -1.
    """
    captioned = repartition_if_small(
        scraped_posts.filter(F.col("caption") != ""), "influencer", "caption"
    )
    posts = captioned.groupBy("influencer", "caption").agg(
        F.min("sighting_id").alias("sighting_id")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    posts = materialize(
        hashing_tf.transform(posts.withColumn("terms", terms(F.col("caption"))))
    )

    idf_scaler = ElementwiseProduct(
        inputCol="counts",
        outputCol="features",
        scalingVec=Vectors.dense(_weights(posts)),
    )
    weighted = idf_scaler.transform(posts)
    has_features = F.exists(
        F.unwrap_udt("features")["values"], lambda weight: weight > 0
    )
    id_cols = ["sighting_id", "influencer", "caption"]
    unassigned = weighted.filter(~has_features).select(
        *id_cols, F.lit(NO_TOPIC).alias("topic"), F.lit("").alias("topic_terms")
    )
    features_df = weighted.filter(has_features)
    if features_df.isEmpty():
        return unassigned

    model = KMeans(
        k=topics, distanceMeasure="cosine", seed=seed, tol=0.01, predictionCol="topic"
    ).fit(features_df)
    assigned = materialize(
        model.transform(features_df).select(*id_cols, "topic", "terms")
    )
    labels = F.lit(_labels(assigned, topics))[F.col("topic")]
    return assigned.select(*id_cols, "topic", labels.alias("topic_terms")).union(
        unassigned
    )


def terms(caption: Column) -> Column:
    """Tokenize a caption into lowercase words, dropping mentions, links, codes and the word truncated by "See more".

    Thai is written without spaces, so every run of Thai script is segmented with Spark's Thai dictionary.
    """
    noise_pattern = rf"(?<!\S)((@|https?://)\S*|\S*({'|'.join(TRUNCATION_SUFFIXES)})\z)"
    cleaned = F.regexp_replace(
        F.regexp_replace(caption, noise_pattern, " "), r"\p{IsThai}+", " $0 "
    )
    tokens = F.filter(words(cleaned), lambda token: ~token.rlike("[0-9]"))

    def segment_thai(token: Column) -> Column:
        thai_words = F.flatten(F.sentences(token, F.lit("th"), F.lit("TH")))
        return F.when(token.rlike(r"\A\p{IsThai}"), thai_words).otherwise(
            F.array(token)
        )

    return F.flatten(F.transform(tokens, segment_thai))


def _weights(posts: DataFrame) -> np.ndarray:
    """Compute each hashed feature's inverse document frequency, down-weighting features seen in few posts."""
    doc_freqs = np.zeros(NUM_HASH_FEATURES)
    for index, count in (
        posts.select(F.explode(F.unwrap_udt("counts")["indices"]))
        .groupBy("col")
        .count()
        .collect()
    ):
        doc_freqs[index] = count
    return (
        np.log((posts.count() + 1) / (doc_freqs + 1))
        * doc_freqs
        / (doc_freqs + EVIDENCE_POSTS)
    )


def _labels(assigned: DataFrame, topics: int) -> list[str]:
    """Label each topic with terms that are frequent in it and rare elsewhere. A term has at most one row per topic."""
    post_terms = assigned.select(
        "topic", F.explode(F.array_distinct("terms")).alias("term")
    )
    counts = post_terms.groupBy("term", "topic").count()
    score = (
        F.col("count")
        * F.col("count")
        / F.sum("count").over(Window.partitionBy("term"))
    )
    top_terms = top_n_per_group(
        counts.withColumn("telling", score),
        ["topic"],
        [F.desc("telling"), "term"],
        NUM_LABEL_TERMS,
    )
    rows = sorted(top_terms.select("position", "topic", "term").collect())
    return [
        " ".join(row.term for row in rows if row.topic == topic)
        for topic in range(topics)
    ]
