"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the ASCII white space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE, -1), "")


def word_count(text: Column) -> Column:
    """The number of words of a text as a long; 0 for NULL."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def is_listed_document() -> Column:
    """Join condition: the row's ``doc_id`` (also NULL) and ``text`` are those of ``__id`` and ``__text_hash``."""
    return F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text_hash"))


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a text; no bytes for NULL."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def blocks_of(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges (first, last) of rows whose sizes add up to ``limit`` at most; a larger row is alone."""
    first = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes)
