"""Queries that run each corpus operator on a full table in ``data_dir``, using the standard pipeline settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    exact_dedup,
    jaccard,
    language,
    licenses,
    pii,
    search,
    stages,
    urls,
)
from tillstar.sources.tables import read_table

# License phrases whose exact matches are also reported separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
# Spark config key for the PII surrogate secret. Spark redacts the value in its logs because the key contains "secret".
SECRET_SETTING = "spark.tillstar.surrogates.secret"


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, the hash of the decoded text, and whether that text matches the original."""
    return stages.tokenize(spark, read_table(spark, data_dir, "documents"), data_dir)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", exact_dedup.text_sha256("text")
    )
    duplicates = exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"])
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and a summary of those that exactly match a base phrase."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    notices = F.col("notices")
    base_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        licenses.format_labels(base_matches).alias("base_labels"),
        licenses.format_labels(notices).alias("labels"),
        licenses.best_match_score(notices).alias("score"),
        "notices",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    usage = stages.build_standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict. Pages are unlabelled, so the tree model's labels come from host keywords."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.filter_urls(
        pages, urls.fit_url_model(urls.label_by_host_words(pages)), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "risk")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector by inner product, quantising components to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise_embedding(F.col("embedding"), 256).alias("vector")
    )
    return search.top_k_search(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates. Set `SECRET_SETTING` for real data: the default is insecure."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_pii(docs, spark.conf.get(SECRET_SETTING, "trial run"))
