"""One function per job on the corpus tables: (session, folder of the tables) -> result.

Each applies an operator of this package to a whole table and derives digests
that make results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm import (alignment, bpe, collocations, decontamination, html_text, licenses, repetition, similar_vectors,
                           simhash, toxicity, url_filter, warc)
from periodica.session import new_work_dir

URL_RULES = (
    url_filter.DomainRule("block", "net", "/"),
    url_filter.DomainRule("allow", "example.net", "/en/"),
    url_filter.DomainRule("block", "example.com", "/de/"),
    url_filter.DomainRule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(table(spark, tables, "pages"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark items, and a digest of those items' ids."""
    found = decontamination.report_contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.scan_licenses(table(spark, tables, "documents"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archives every page with repeated payloads stored once, and lists the archived records."""
    pages = table(spark, tables, "pages")
    kind = dict(pages.dtypes)["page_id"]
    records = warc.archive_pages(pages, new_work_dir(spark, "archives"))
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes decoded from them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.tokenize(table(spark, tables, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL, by domain rules and vocabulary."""
    return url_filter.judge_urls(table(spark, tables, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return repetition.judge_quality(table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, by a model learnt from the labelled documents outside the held-out fold."""
    docs = table(spark, tables, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, table(spark, tables, "labels")))


def phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language that occur together most."""
    return collocations.collocations(table(spark, tables, "documents"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how the tokens of two tokenizers lie over each other, with a digest of the shared groups."""
    folder = os.environ["TOKENIZER_DIR"]
    files = alignment.TokenizerFiles.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    stored = new_work_dir(spark, "aligned")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (alignment.align_tokens(table(spark, tables, "documents"), files).withColumn("groups_sha256", digest).drop("groups")
     .write.parquet(stored))
    return alignment.count_links(spark.read.parquet(stored)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's links to near duplicates of its label, their group, and whether it is the one to keep."""
    return similar_vectors.near_duplicate_vectors(table(spark, tables, "embeddings"))
