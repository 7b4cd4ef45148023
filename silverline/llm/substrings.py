"""Remove long repeated substrings, found by refining buckets of byte strings.

Positions first share a bucket when their next 8 bytes are equal.  A bucket is
then refined by the bucket identifier found a fixed distance further on:
equal identifiers at ``i`` and at ``i + 8`` mean 16 equal bytes, and the new
identifiers serve the next round, until a bucket stands for the full length.
Identifiers are computed from the pair they refine, so all tasks agree on them
without a global sort.

Only few positions have to travel.  Every window of the full length is filed
under the smallest 64-byte identifier inside it, its *anchor*; neighbouring
windows mostly share it and form a *stretch*.  Equal windows have equal
anchors, so a stretch whose anchor occurs nowhere else holds no repeat, and
equal stretches repeat as a whole.  Windows are compared one by one only where
stretches share an anchor and differ, that is near the ends of repeated passages:
there, buckets with several members are refined by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import aggregate_for_join
from ..session import stored
from .bloom import flag_possible
from .text import utf8

LENGTH = 200
ANCHOR_BYTES = 64
# Short texts are read together up to this size, longer ones in parts that overlap by one window.
PART_BYTES = 1 << 18
# Anchors whose different stretches hold more bytes than this are counted window by window.
MAX_CROWD_BYTES = 1 << 20
# Bytes compared together in one step of a task.
GROUP_BYTES = 1 << 21
_FIRST, _SECOND, _LAST = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def refined(identifiers: np.ndarray, distance: int) -> np.ndarray:
    """New bucket identifiers from each identifier and the one ``distance`` bytes later."""
    mixed = identifiers[:-distance] * _FIRST
    mixed ^= mixed >> np.uint64(32)
    mixed += identifiers[distance:] * _SECOND
    mixed ^= mixed >> np.uint64(29)
    mixed *= _LAST
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


class Stretches(NamedTuple):
    """Runs of neighbouring windows with one anchor: their piece of text, first window, number of windows, anchor
    and a checksum of the windows; ``inner`` marks those that may repeat within themselves."""

    piece: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    inner: np.ndarray


def _refine_to(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket identifiers for 8 bytes, then for ever longer strings up to ``length``."""
    names = data.astype(np.uint64)
    for distance, bits in ((1, 8), (2, 16), (4, 32)):
        names = names[:-distance] | names[distance:] << np.uint64(bits)
    size = 8
    yield size, names
    while size < length:
        distance = min(size, length - size)
        names = refined(names, distance)
        size += distance
        yield size, names


def window_names(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket identifier of every string of ``length`` bytes."""
    for _, names in _refine_to(data, length):
        pass
    return names


def repeated_starts(data: np.ndarray, is_start: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` bytes start that also start at another of the marked places, in order.

    Positions are sorted into buckets by their first bytes.  Every member points
    to the first one of its bucket.  Buckets are refined by sorting their members
    on the pointer found a fixed distance further on, and the new pointers serve
    the next round.  Positions alone in their bucket are never sorted again.
    """
    size = min(ANCHOR_BYTES, length)
    keys = window_names(data, size)
    positions = np.arange(len(keys))
    pointer = np.arange(len(data))
    while True:
        if size == length:
            marked = is_start[positions]
            keys, positions = keys[marked], positions[marked]
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        members = np.diff(first, append=len(keys))
        pointer[positions] = np.repeat(positions[first], members)
        positions = positions[np.repeat(members > 1, members)]
        if size == length or not len(positions):
            return np.sort(positions)
        distance = min(size, length - size)
        beyond = positions + distance >= len(data)
        later = positions[~beyond]
        keys = pointer[later] << 32 | pointer[later + distance]
        pointer[positions[beyond]] = positions[beyond]
        positions = later
        size += distance


def stretches(pieces: list[bytes], length: int) -> Stretches:
    """The stretches of some pieces of text, each at least ``length`` bytes long, which are read together."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begin, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    for size, names in _refine_to(data, length):
        if size == ANCHOR_BYTES:
            anchors = names
    places = length - ANCHOR_BYTES + 1
    # Windows that reach into the next piece do not count.
    piece = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begin[piece] + inside
    smallest = _smallest(anchors, places)[at]
    start = np.flatnonzero((np.diff(smallest, prepend=~smallest[:1]) != 0) | (np.diff(piece, prepend=-1) != 0))
    # A position is an anchor if it is the smallest of some window around it.
    filed = np.zeros(len(names), np.uint64)
    filed[at] = smallest
    largest = ~_smallest(~np.pad(filed, places - 1, constant_values=np.uint64(0)), places)
    chosen = np.flatnonzero(anchors == largest)
    owned = anchors[chosen] ^ (np.searchsorted(begin, chosen, "right") - 1).astype(np.uint64) * _LAST
    twice = owned[1:][owned[1:] == owned[:-1]]
    anchor, piece = smallest[start], piece[start]
    content = np.add.reduceat((names * _FIRST ^ names >> np.uint64(31))[at], start)
    inner = np.isin(anchor ^ piece.astype(np.uint64) * _LAST, twice)
    return Stretches(piece, inside[start], np.diff(start, append=len(smallest)), anchor, content, inner)


def _pieces(keys: pd.Series, texts: pd.Series, length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Keys, offsets and bytes of texts in groups of about ``PART_BYTES``; texts too short for one window are left out."""
    owner, offset, pieces, size = [], [], [], 0
    for key, text in zip(keys, texts, strict=True):
        for begin in range(0, len(text) - length + 1, PART_BYTES):
            pieces.append(text[begin : begin + PART_BYTES + length - 1])
            owner.append(key)
            offset.append(begin)
            size += len(pieces[-1])
            if size >= PART_BYTES:
                yield owner, offset, pieces
                owner, offset, pieces, size = [], [], [], 0
    if pieces:
        yield owner, offset, pieces


def _stretch_rows(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch of every text: ``doc_key``, ``start``, ``windows``, ``anchor``, ``content``, ``inner``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, offset, pieces in _pieces(batch["doc_key"], batch["text"], length):
                found = stretches(pieces, length)
                yield pd.DataFrame({
                    "doc_key": np.array(owner)[found.piece], "start": np.array(offset)[found.piece] + found.start, "windows": found.windows,
                    "anchor": found.anchor.view(np.int64), "content": found.content.view(np.int64), "inner": found.inner,
                })

    return texts.mapInPandas(find, "doc_key long, start long, windows long, anchor long, content long, inner boolean")


def _texts_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts that ``rows`` (``doc_key``, ``start``, ``windows``, ``anchor``) belong to, with these rows as lists."""
    lists = aggregate_for_join(rows, "doc_key", F.collect_set(F.struct("start", "windows", "anchor")).alias("r"))
    lists = stored(lists.select("doc_key", F.col("r.start").alias("starts"), F.col("r.windows").alias("counts"), F.col("r.anchor").alias("anchors")), "wanted-stretches")
    possible = flag_possible(texts, F.col("doc_key"), lists.select("doc_key"), "__wanted").where("__wanted").drop("__wanted")
    return possible.join(lists, "doc_key")


def _compare(held: list[tuple], length: int) -> pd.DataFrame:
    """The repeated windows among some pieces of text (document, start, bytes), neighbouring ones as one row."""
    sizes = np.array([len(piece) for *_, piece in held])
    begin = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(held)), sizes)
    inside = np.arange(len(piece)) - begin[piece]
    data = np.frombuffer(b"".join(piece for *_, piece in held), np.uint8)
    again = repeated_starts(data, inside <= sizes[piece] - length, length)
    first = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(piece[again], prepend=-1) != 0))
    at = again[first]
    keys, starts = np.array([key for key, *_ in held], np.int64), np.array([start for _, start, _ in held], np.int64)
    return pd.DataFrame({"doc_key": keys[piece[at]], "start": starts[piece[at]] + inside[at], "windows": np.diff(first, append=len(again))})


def _same_windows_of_groups(texts: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """Compare the windows of stretches with one anchor, many anchors at a time.

    Only the bytes of the stretches travel.  They arrive sorted by anchor and
    are compared as soon as ``GROUP_BYTES`` have come together, so a task holds
    that much and one anchor's stretches (``MAX_CROWD_BYTES``) at most.
    """

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_key", "start", "anchor", "piece"]
        for batch in batches:
            found, size = [], 0
            for key, text, *lists in batch.itertuples(index=False):
                for start, count, anchor in zip(*lists, strict=True):
                    found.append((key, start, anchor, text[start : start + count + length - 1]))
                    size += count + length
                    if size >= GROUP_BYTES:
                        yield pd.DataFrame(found, columns=names)
                        found, size = [], 0
            if found:
                yield pd.DataFrame(found, columns=names)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            for key, start, anchor, piece in batch.itertuples(index=False):
                if size >= GROUP_BYTES and anchor != last:
                    yield _compare(held, length)
                    held, size = [], 0
                held.append((key, start, piece))
                size, last = size + len(piece), anchor
        if held:
            yield _compare(held, length)

    pieces = _texts_of(texts, rows).select("doc_key", "text", "starts", "counts", "anchors").mapInPandas(
        take, "doc_key long, start long, anchor long, piece binary"
    )
    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "doc_key long, start long, windows long")


def _same_windows_by_count(texts: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """Compare windows as rows that are counted with partial aggregation, for anchors of any number of stretches."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, *lists in batch.itertuples(index=False):
                for start, count, anchor in zip(*lists, strict=True):
                    names = window_names(np.frombuffer(text, np.uint8)[start : start + count + length - 1], length)
                    yield pd.DataFrame({
                        "doc_key": np.full(count, key), "start": np.arange(start, start + count),
                        "anchor": np.full(count, anchor), "name": names.view(np.int64),
                    })

    columns = _texts_of(texts, rows).select("doc_key", "text", "starts", "counts", "anchors")
    windows = stored(columns.mapInPandas(expand, "doc_key long, start long, anchor long, name long"), "windows")
    twice = aggregate_for_join(windows, ["anchor", "name"], F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return windows.join(twice, ["anchor", "name"]).select("doc_key", "start", F.lit(1).cast("long").alias("windows"))


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where windows of ``length`` bytes start that also start elsewhere: ``doc_key``, ``start``, ``windows``.

    ``texts`` has a ``doc_key`` and a binary ``text``.  Each output row stands
    for ``windows`` windows at consecutive bytes.
    """
    every = stored(_stretch_rows(texts, length), "stretches")
    anchors = every.groupBy("anchor").agg(F.sum(F.when(F.col("inner"), 2).otherwise(1)).alias("n"))
    common = stored(anchors.where("n > 1").select(F.col("anchor").alias("shared")), "shared-anchors")
    found = flag_possible(every, F.col("anchor"), common, "__shared").where("__shared").drop("__shared")
    shared = stored(found.join(common, F.col("anchor") == F.col("shared")).drop("shared"), "shared-stretches")

    kind = ["anchor", "content", "windows"]
    kinds = stored(
        aggregate_for_join(
            shared, kind, F.count(F.lit(1)).alias("copies"), F.max("inner").alias("inner"), F.min(F.struct("doc_key", "start")).alias("first")
        ),
        "stretch-kinds",
    )
    whole = shared.join(kinds.where("copies > 1").select(*kind), kind).select("doc_key", "start", "windows")

    # One example of every different stretch under an anchor that has an undecided one.
    undecided = F.max((F.col("copies") == 1).cast("int")).alias("undecided")
    crowd_bytes = F.sum(F.col("windows") + length - 1).alias("bytes")
    crowds = aggregate_for_join(kinds, "anchor", F.count(F.lit(1)).alias("crowd"), crowd_bytes, F.max("inner").alias("again"), undecided)
    crowds = crowds.where("undecided = 1 and (crowd > 1 or again)").select("anchor", "bytes")
    examples = stored(
        kinds.join(crowds, "anchor").select("first.doc_key", "first.start", "windows", "anchor", "bytes"), "example-stretches"
    )
    few = _same_windows_of_groups(texts, examples.where(F.col("bytes") <= MAX_CROWD_BYTES), length)
    many = _same_windows_by_count(texts, examples.where(F.col("bytes") > MAX_CROWD_BYTES), length)
    return whole.union(few).union(many)


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns all columns of ``docs`` but ``text``, and ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes.  Texts are UTF-8 and judged as given, not as left by
    other cuts; matches never cross documents and may overlap.  NULL texts
    are empty.  A repeated row repeats its whole text.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    text = utf8(F.col("text"))
    keyed = docs.drop(*added).withColumn("__key", F.xxhash64("doc_id", "text")).withColumn("text", text)
    found = repeated_windows(keyed.select(F.col("__key").alias("doc_key"), "text"), length)
    covers = aggregate_for_join(found, "doc_key", F.collect_set(F.struct("start", "windows")).alias("__covers"))
    covers = covers.select(F.col("doc_key").alias("__key"), F.col("__covers.start").alias("__starts"), F.col("__covers.windows").alias("__windows"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = []
        for value, begin, count in zip(texts, starts, windows, strict=True):
            if begin is None or not len(begin):
                rows.append((0, 0, value))
                continue
            change = np.zeros(len(value) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, np.asarray(begin) + np.asarray(count) + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((int(gone.sum()), spans, np.frombuffer(value, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    covers = stored(covers, "repeated-runs")
    flagged = flag_possible(keyed, F.col("__key"), covers.select("__key"), "__hit")
    # Texts without repeats need no shuffle.
    clean = flagged.where("not __hit").select("*", F.lit(None).cast("array<bigint>").alias("__starts"), F.lit(None).cast("array<bigint>").alias("__windows"))
    joined = clean.unionByName(flagged.where("__hit").join(covers, "__key", "left")).withColumn("__cut", cut("text", "__starts", "__windows"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *added)]
    return joined.select(*kept, F.octet_length("text").cast("long").alias("n_bytes"), "__cut.*")
