"""Filter URLs by host and path rules and by a list of blocked URLs.

The list is first compressed into a blocked Bloom filter, whose size is fixed,
so it can always be broadcast.  Only URLs that the filter
lets through as possible hits are shuffled to the exact join with the list,
which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .bloom import MAX_BLOCKS, flag_possible


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without one."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without a leading ``www.`` or ``m.`` and path without trailing slashes; scheme, query and fragment go."""
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), F.rtrim(url_path(url), F.lit("/")))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits as a struct (``rule``, ``verdict``); NULL when none does."""
    ordered = sorted(rules, key=lambda rule: -len(rule.text))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    return F.coalesce(*[
        F.when(fit, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for fit, r in zip(fits, ordered, strict=True)
    ])


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], listed: DataFrame, blocks: int = MAX_BLOCKS) -> DataFrame:
    """Judge every page's ``url``: adds ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Where none fits, a page is blocked
    when its canonical URL is in ``listed`` (a DataFrame with a ``url``
    column) and allowed otherwise.  ``blocks`` bounds the Bloom filter, which
    is broadcast; a longer list only sends more pages to the exact join.
    NULL URLs and those without ``://`` have an empty host and path and are
    allowed, as no list names them.  Every row and other column is kept.
    """
    names = {"host", "path", "rule", "verdict"}
    kept = [c for c in pages.columns if c not in names]
    url = F.col("url").cast("string")
    parsed = pages.select(*[F.col(f"`{c}`") for c in kept], url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("__canonical"))
    judged = parsed.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))

    blocked = stored(
        listed.select(canonical_url(F.col("url").cast("string")).alias("__listed")).where("__listed != ''").distinct(), "listed-urls"
    )
    undecided = F.when(F.col("__rule").isNull(), F.col("__canonical"))
    tested = flag_possible(judged, undecided, blocked, "__possible", blocks)

    def finished(rows: DataFrame, listed_page: Column) -> DataFrame:
        verdict = F.coalesce(F.col("__rule.verdict"), F.when(listed_page, "block").otherwise("allow"))
        return rows.select(*[F.col(f"`{c}`") for c in kept], "host", "path", F.col("__rule.rule").alias("rule"), verdict.alias("verdict"))

    misses = finished(tested.where(~F.col("__possible")), F.lit(False))
    hits = tested.where("__possible").join(blocked, F.col("__canonical") == F.col("__listed"), "left")
    return misses.union(finished(hits, F.col("__listed").isNotNull()))
