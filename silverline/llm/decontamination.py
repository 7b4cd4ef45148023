"""Find benchmark items in documents, also when words were changed, added or left out.

A random walk (the CGK embedding) over the words of an item and of a
document's window of the same length turns few edits into few differing
places.  Sampling some places of the walk gives hash keys on which similar
windows agree with good probability; enough repetitions reach the target
recall.  Long items are hashed in parts, as the walks of a long item and its
copy drift apart; some part is edited no more than the whole.  Every window
that shares a key with an item is then checked by its exact word edit distance.

Windows start where a run of three words also occurs in the item.  A copy with
few enough edits always keeps a certain number of these runs, so documents
that share fewer with an item are passed over and no match is lost.  Shorter
items are looked up by runs of two words, and those too short for even one
edit by all their words.
Items are handed to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .text import blocks_of, is_listed_document, utf8
from .wordhash import HashedWords, hash_words

MIN_SIMILARITY = 0.8
# Shorter items have no edit to spare and must occur word for word.
MIN_EDITED_WORDS = 5
# An edit breaks as many runs as a run has words; items below this length keep none of three words for sure.
SEED_WORDS = 3
MIN_SEEDED_WORDS = 8
SAMPLED_PLACES = 2
# Longer items are hashed in parts of about equal length.
PART_WORDS = 60
# The share of walk places on which a part and its most edited allowed copy still agree, measured
# where it is least: parts of 60 words of which every fifth is left out.
AGREEING_PLACES = 0.34
TARGET_RECALL = 0.97
BLOCK_ITEMS = 20_000
# A word is looked up only if an item has a word whose hash starts alike.
KNOWN_BITS = 20
# Texts searched together.
BLOCK_BYTES = 1 << 20
# The walk takes about two steps per word.
WALK_STEPS = 2
_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, MIN_EDITED_WORDS) | 1


def repetitions(recall: float = TARGET_RECALL) -> int:
    """How many independent walks give the target recall for the most edited allowed copy."""
    return math.ceil(math.log(1 - recall) / math.log(1 - AGREEING_PLACES**SAMPLED_PLACES))


def infix_distance(item: list[int], text: list[int]) -> int:
    """The smallest word edit distance between the item and any run of the text (bit-parallel)."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for word in text:
        match = where.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right = down | ~(diagonal | up) & full
        left = up & diagonal
        score += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        best = min(best, score)
    return best


def edit_budget(words: int, similarity: float = MIN_SIMILARITY) -> int:
    """The most edits that an item of so many words may have."""
    return int((1 - similarity) * words + 1e-9)


class ItemIndex:
    """The items of one block: their words, the places of their three-word runs, and their keys."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float, walks: int) -> None:
        self.similarity, self.walks = similarity, walks
        hashed = hash_words([text for _, text in items])
        self.vocabulary = np.unique(hashed.words)
        self.known = np.zeros(1 << KNOWN_BITS, bool)
        self.known[self.vocabulary >> np.uint64(64 - KNOWN_BITS)] = True
        texts = [(i, words.tolist()) for (i, _), words in zip(items, self.numbered(hashed), strict=True) if len(words)]
        # Long items come first.
        self.items = sorted(texts, key=lambda item: len(item[1]) < MIN_EDITED_WORDS)
        long = [item for item in texts if len(item[1]) >= MIN_EDITED_WORDS]
        self.short: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in {len(words) for _, words in self.items[len(long) :]}:
            numbers = np.array([n for n, (_, words) in enumerate(self.items) if len(words) == length])
            wanted = np.array([self.items[n][1] for n in numbers], np.int64)
            order = np.argsort(wanted @ _FACTORS[:length], kind="stable")
            self.short[length] = (wanted @ _FACTORS[:length])[order], numbers[order], wanted[order]
        self.lengths = np.array([len(words) for _, words in long], np.int64)
        budgets = np.array([edit_budget(n, similarity) for n in self.lengths], np.int64)
        self.seed_words = np.where(self.lengths < MIN_SEEDED_WORDS, SEED_WORDS - 1, SEED_WORDS)
        self.least_runs = self.lengths + 1 - self.seed_words * (budgets + 1)
        parts = -(-self.lengths // PART_WORDS)
        self.item_of_part, number_in_item = np.repeat(np.arange(len(parts)), parts), _ranges(parts)
        whole, of = self.lengths[self.item_of_part], parts[self.item_of_part]
        self.part_first = whole * number_in_item // of
        self.part_lengths = whole * (number_in_item + 1) // of - self.part_first
        codes, parts_of, offsets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number, (_, words) in enumerate(long):
            run = run_codes(np.array(words, np.int64), int(self.seed_words[number]))
            codes.append(run)
            own = np.flatnonzero(self.item_of_part == number)
            part = own[np.searchsorted(self.part_first[own], np.arange(len(run)), side="right") - 1]
            parts_of.append(part)
            offsets.append(np.arange(len(run)) - self.part_first[part])
        order = np.argsort(np.concatenate(codes), kind="stable")
        self.codes, self.part_of, self.offset = (np.concatenate(a)[order] for a in (codes, parts_of, offsets))
        words = np.concatenate([np.zeros(0, np.int64), *[np.array(w, np.int64) for _, w in long]])
        starts = np.cumsum(self.part_lengths) - self.part_lengths
        self.keys = self.walk_keys(words, starts, self.part_lengths)

    def numbered(self, hashed: HashedWords) -> list[np.ndarray]:
        """Each text's words as numbers; -1 for words that no item has."""
        numbers = np.full(len(hashed.words), -1, np.int64)
        if len(self.vocabulary):
            likely = np.flatnonzero(self.known[hashed.words >> np.uint64(64 - KNOWN_BITS)])
            words = hashed.words[likely]
            at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
            numbers[likely] = np.where(self.vocabulary[at] == words, at, -1)
        return [numbers[a:b] for a, b in zip(hashed.first, hashed.first[1:], strict=False)]

    def walk_keys(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One key per window and walk.

        Every step writes the current word and moves on if the walk's random
        bit for this step and word says so.  Past the window's end it writes
        a blank.  The places that enter the key depend on the window's length.
        """
        keys = np.zeros((len(starts), self.walks), np.int64)
        if not len(starts):
            return keys
        padded = np.append(words, -2)
        for walk in range(self.walks):
            random = np.random.default_rng(walk)
            places = (random.random(SAMPLED_PLACES)[:, None] * lengths * WALK_STEPS).astype(np.int64)
            noise = random.integers(-(1 << 62), 1 << 62, int(places.max()) + 1)
            at = np.zeros(len(starts), np.int64)
            for step in range(int(places.max()) + 1):
                word = np.where(at < lengths, padded[np.minimum(starts + at, len(words))], -2)
                for sampled in places:
                    keys[:, walk] = np.where(sampled == step, keys[:, walk] * _MULTIPLIER + word + 3, keys[:, walk])
                mixed = (word + 3) * _MULTIPLIER ^ noise[step]
                at += ((mixed ^ mixed >> 29) * _MULTIPLIER >> 40) & 1
        return keys

    def short_matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text number, item number, place): the first exact copy of each short item in a text."""
        for length, (codes, numbers, wanted) in self.short.items():
            if len(words) < length:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(words, length)
            which, place = _lookup(codes, windows @ _FACTORS[:length])
            same = (windows[place] == wanted[which]).all(axis=1)
            which, place = which[same], place[same]
            text = np.searchsorted(ends, place)
            _, first = np.unique(text * len(codes) + which, return_index=True)
            yield from zip(text[first].tolist(), numbers[which[first]].tolist(), place[first].tolist(), strict=True)

    def matches(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item number, first word, edits): each item found in a text, at its best place."""
        if not self.items:
            return
        words = np.concatenate([np.append(text, -1) for text in texts])
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        for t, i, s in self.short_matches(words, ends):
            yield t, i, s - int(ends[t] - len(texts[t])), 0
        found = [_lookup(self.codes, run_codes(words, n)) for n in np.unique(self.seed_words).tolist()]
        which, place = (np.concatenate([np.zeros(0, np.int64), *[pair[side] for pair in found]]) for side in (0, 1))
        part = self.part_of[which]
        item = self.item_of_part[part]
        text = np.searchsorted(ends, place)
        # Each edit breaks as many runs as a run has words at most, so a match keeps at least this many of the item's.
        _, pair, shared = np.unique(text * len(self.items) + item, return_inverse=True, return_counts=True)
        enough = shared[pair] >= self.least_runs[item]
        begins = np.append(-1, ends) + 1
        starts = np.maximum(place - self.offset[which], begins[text])
        windows = np.unique(np.stack([text, part, starts])[:, enough], axis=1)
        same = (self.walk_keys(words, windows[2], self.part_lengths[windows[1]]) == self.keys[windows[1]]).any(axis=1)
        text, part, starts = windows[:, same]
        starts = np.maximum(starts - self.part_first[part], begins[text])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, s in np.unique(np.stack([text, self.item_of_part[part], starts]), axis=1).T.tolist():
            wanted, begin, end = self.items[i][1], int(ends[t] - len(texts[t])), int(ends[t])
            budget = edit_budget(len(wanted), self.similarity)
            if best.get((t, i), (1, 0))[0] == 0:
                continue
            if words[s : min(end, s + len(wanted))].tolist() == wanted:
                edits = 0
            else:
                edits = infix_distance(wanted, words[max(begin, s - budget) : min(end, s + len(wanted) + budget)].tolist())
            if edits <= budget:
                best[t, i] = min(best.get((t, i), (edits, s - begin)), (edits, s - begin))
        for (t, i), (edits, s) in best.items():
            yield t, i, s, edits


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for each n in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _lookup(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``codes``, which is sorted, and in ``wanted`` that hold the same number."""
    first = np.searchsorted(codes, wanted, side="left")
    count = np.searchsorted(codes, wanted, side="right") - first
    hits = np.flatnonzero(count)
    return np.repeat(first[hits], count[hits]) + _ranges(count[hits]), np.repeat(hits, count[hits])


def run_codes(words: np.ndarray, length: int) -> np.ndarray:
    """A number per run of two or three words; negative if a word is not in the vocabulary."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    # No word has the highest number, which marks runs of two.
    a, b, c = (words[i : len(words) - length + 1 + i] if i < length else np.int64((1 << 21) - 1) for i in range(3))
    return np.where((a < 0) | (b < 0) | (c < 0), -1, (a << 42) ^ (b << 21) ^ c)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY, recall: float = TARGET_RECALL
) -> DataFrame:
    """Which documents hold which items: ``doc_id``, ``item_id``, ``first_word``, ``edits``, ``item_words``.

    An item (``item_id``, ``text``) is found where some run of the document's
    words turns into it with at most ``1 - similarity`` edits per item word.
    Case and punctuation do not count.  Items of fewer than five words have no
    edit to spare; ``item_words`` tells how much such a match says.
    NULL and empty texts hold nothing.  A document appears once per item; repeated
    rows appear again.
    """
    items = benchmark.select("item_id", utf8(F.col("text")).alias("text")).distinct()
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    found = f"array<struct<item_id:{item_type},first_word:bigint,edits:int,item_words:int>>"

    def found_in_block(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        listed = sorted(((r.item_id, bytes(r.text)) for r in own), key=lambda pair: (pair[0] is None, pair))

        @F.pandas_udf(found)
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(listed, similarity, repetitions(recall))
            for batch in batches:
                rows: list[list[dict]] = [[] for _ in batch]
                for first, last in blocks_of(batch.str.len().to_numpy(), BLOCK_BYTES):
                    for text, item, at, edits in index.matches(index.numbered(hash_words(batch.iloc[first:last].tolist()))):
                        item_id, words = index.items[item]
                        rows[first + text].append({"item_id": item_id, "first_word": at, "edits": edits, "item_words": len(words)})
                yield pd.Series(rows, dtype=object)

        return texts.select("doc_id", F.explode(search("text")).alias("found")).select("doc_id", "found.*")

    return reduce(DataFrame.union, [found_in_block(b) for b in range(blocks)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_item_words: int = MIN_EDITED_WORDS) -> DataFrame:
    """Only the documents that hold no benchmark item, judged by their own text even if they share a ``doc_id``.

    Items of fewer than ``min_item_words`` words drop nothing: an answer like
    "yes" stands in most texts by chance.
    """
    named = docs.select(F.struct(F.col("doc_id").alias("__id"), F.xxhash64("text").alias("__text_hash")).alias("doc_id"), "text")
    found = find_benchmark_items(named, benchmark).where(F.col("item_words") >= min_item_words)
    # Stored first, so that the planner sees how few they are and need not shuffle the documents.
    listed = stored(found.select("doc_id.*").distinct(), "contaminated")
    return docs.join(listed, is_listed_document(), "left_anti")
