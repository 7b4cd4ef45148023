"""Runnable jobs over text tables: each takes a session and the folder holding the input tables.

The folder holds one parquet file per table, ``<name>.parquet``: ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from . import (
    decontamination,
    html_text,
    line_dedup,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    substrings,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from .text import word_count

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TOXIC_SCORE = 0.3
GOOD_SCORE = 0.7

URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)
# Words by which hosts announce adult content, gambling, pill shops, advertising or spam in their name.
UNWANTED_HOST_WORDS = (
    "adult", "porn", "xxx", "sex",
    "casino", "bets", "betting", "poker", "gambling",
    "pills", "viagra",
    "ads", "adserver",
    "spam", "malware", "phishing",
)
UNWANTED_HOST = rf"(^|[.-])({'|'.join(UNWANTED_HOST_WORDS)})([.-]|$)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing classifiers: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.drop_shared_lines(docs, F.col("source"))


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    m = F.col("measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    kept = ~failed & (F.size("broken_rules") == 0)
    return judged.select("doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"), "broken_rules")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity classifier, trained without the held-out documents."""
    return toxicity.fit_toxicity(docs, labels, ~is_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its language's threshold calls it toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    score = F.col("toxicity")
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
        (score >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mixed = mixing.mix_sources(document_sizes(read_table(spark, folder, "documents")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats"
    )


def document_hash() -> Column:
    """The hash by which a mix picks documents: fixed per id, so reruns agree."""
    return F.xxhash64("doc_id")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the ``size`` in words and a fixed ``hash`` of every document, as a stored table."""
    return stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_hash().alias("hash")), "document-sizes"
    )


def repeated_substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its long repeated substrings."""
    cut = substrings.cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read every record back and describe it."""
    records = warc.read_records(warc.write_archives(read_table(spark, folder, "pages")))
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    size = F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")
    return records.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")


def url_verdicts(spark: SparkSession, folder: str, blocked_urls: str | None = None) -> DataFrame:
    """Allow or block every page by URL rules and a list of blocked URLs.

    ``blocked_urls`` is the path of a Parquet table with a ``url`` column.
    Without one, the pages whose host names unwanted content are the list.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    if blocked_urls:
        listed = spark.read.parquet(blocked_urls)
    else:
        listed = pages.where(url_filter.url_host(F.col("url")).rlike(UNWANTED_HOST)).select("url")
    return url_filter.filter_urls(pages, URL_RULES, listed).drop("url")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, and where."""
    docs = read_table(spark, folder, "documents")
    return decontamination.find_benchmark_items(docs, read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document by the trained classifier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(docs, read_table(spark, folder, "labels"), ~is_held_out(F.col("doc_id")))
    scored, score = quality_model.score_quality(docs, model), F.col("quality")
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= GOOD_SCORE).cast("int").alias("predicted")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, their error, and a digest of the codebooks they refer to."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = html_text.extract_main_text(pages, html_text.fit_extractor(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
