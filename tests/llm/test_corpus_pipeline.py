"""The corpus pipeline on a small folder and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from silverline.llm import decontamination, jobs


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, medium):
    docs = jobs.read_table(spark, medium, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, medium), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    benchmark = jobs.read_table(spark, medium, "benchmark")
    assert decontamination.find_benchmark_items(docs, benchmark).count() == 0
    mixed = corpus_pipeline.mix_sources(spark, docs, medium)
    assert mixed.where("repeats < 1 or repeats > 3").count() == 0


def test_stages_keep_columns_named_like_their_own(spark, medium):
    docs = jobs.read_table(spark, medium, "documents").limit(200)
    for name in ("toxic", "toxicity", "size", "hash", "target", "source_size", "component_id", "fingerprint", "n_removed_lines"):
        docs = docs.withColumn(name, F.lit("mine"))
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, medium)
        assert rows.columns[: len(docs.columns)] == docs.columns
        assert rows.where("toxic != 'mine' or toxicity != 'mine' or size != 'mine' or target != 'mine' or fingerprint != 'mine'").count() == 0


def test_pipeline_accepts_rows_with_missing_values(spark, medium):
    docs = jobs.read_table(spark, medium, "documents").limit(50)
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "a", 0), (-1, "", "en", "a", 0)], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.union(odd), medium).count() > 0
        assert stage(spark, docs.limit(0), medium).count() == 0


def test_mix_keeps_rows_that_share_an_id_apart(spark, medium):
    # Made-up rows: every id occurs once in a small and once in a large source.
    rows = [(i, "one two three", "en", source, 13) for i in range(40) for source in ("a", "b", "b2")[: 2 + i % 2]]
    docs = spark.createDataFrame(rows, jobs.read_table(spark, medium, "documents").schema)
    mixed = corpus_pipeline.mix_sources(spark, docs, medium).select("doc_id", "source")
    assert mixed.count() == mixed.distinct().count() > 40
