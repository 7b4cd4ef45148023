"""Prepare a document corpus for training: filter, deduplicate, decontaminate and mix it.

Every stage takes the session, the documents that the stage before kept, and
the folder of the other input tables.  :func:`run` writes each stage's result
as Parquet to the shared checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import decontamination, jobs, line_dedup, mixing, simhash, toxicity
from silverline.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects for their language."""
    model = jobs.toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that many sources share; no document is dropped."""
    cut = line_dedup.drop_shared_lines(docs, F.col("source"), count=None)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``repeats``: how often each enters the training data."""
    cuts = mixing.mix_cuts(jobs.document_sizes(docs))
    mixed = mixing.with_repeats(docs, cuts, jobs.document_hash()).where("repeats > 0")
    return mixed.select(*[f"`{c}`" for c in docs.columns if c != "repeats"], "repeats")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
