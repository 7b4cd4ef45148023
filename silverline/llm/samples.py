"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int, max_text_bytes: int, max_bytes: int | None = None
) -> DataFrame:
    """About ``max_rows`` labelled documents at most: ``doc_id``, ``text``, ``lang``, ``label``.

    The sample is a fixed hash range of the document ids, so reruns agree.
    Only labels for which ``usable`` holds count, and texts over
    ``max_text_bytes`` are not used for training.  With ``max_bytes``, the sample
    is a stored table, thinned out if its texts are longer than that in all.
    The sampled labels are few enough to broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & usable).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.cast("string").alias("lang"))
    sample = texts.where(F.octet_length("text") <= max_text_bytes).join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
    if max_bytes is None:
        return sample
    sample = stored(sample, "labelled-sample")
    kept = min(1.0, max_bytes / max(1, sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0))
    return sample.where(F.pmod(F.xxhash64("doc_id", F.lit("thinned")), F.lit(1_000_000)) < int(kept * 1_000_000))
