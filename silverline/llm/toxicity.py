"""A small convolutional text classifier for toxicity, trained and applied with numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters.  Filters of several widths slide over the words, the strongest
response of each filter over the whole text is kept, and a logistic layer
turns these into a score.  Decision thresholds are calibrated per language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .text import blocks_of, utf8
from .wordhash import hash_words

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
# Words under a filter, and filters of each width.
WIDTHS = (1, 2, 3)
FILTERS = 8
GAP = max(WIDTHS) - 1
# A small sample is read more often, up to this many steps in all.
EPOCHS = 5
MIN_STEPS = 400
BATCH = 64
LEARNING_RATE = 0.05
# Bytes hashed and words convolved at once; longer texts are convolved in overlapping parts.
BLOCK_BYTES = 1 << 18
BLOCK_WORDS = 1 << 14
# The training sample: documents, bytes of one text and bytes of all.
MAX_SAMPLE = 10_000
MAX_TEXT_BYTES = 60_000
MAX_SAMPLE_BYTES = 1 << 26
# Parts of the sample that are each scored by a model trained on the others.
PARTS = 3
# Toxic texts that the other languages count for when a language's threshold is set.
SHARED_POSITIVES = 5


def word_buckets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The two hashed embedding rows of every word, and where each text starts.

    Each text is followed by padding, so that a filter on its last words sees no other text.
    """
    hashed = hash_words(texts)
    out = np.full((len(hashed.words) + GAP * len(texts), 2), BUCKETS, np.int64)
    rows = np.arange(len(hashed.words)) + GAP * np.repeat(np.arange(len(texts)), np.diff(hashed.first))
    for column, hashes in enumerate((hashed.words, hashed.prefixes)):
        out[rows, column] = hashes >> np.uint64(64 - BUCKET_BITS)
    return out, hashed.first + GAP * np.arange(len(hashed.first))


@dataclass
class ToxicityModel:
    """The weights, and the decision threshold of each language ('' for all others).

    ``filters[k]`` weighs the k-th word under a filter.  Filters are sorted by
    width, so the wider ones are the last columns and every later word has
    fewer of them.
    """

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.5})

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(pooled + self.biases, 0)
        return 1 / (1 + np.exp(-(hidden @ self.output[:-1] + self.output[-1]).astype(np.float64)))


def responses(tables: Sequence[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Every filter's response at every word but the last ``GAP``.

    ``tables[k]`` holds what each embedding row adds when its word is the k-th under a filter.
    """
    size = len(words) - GAP
    out = tables[0][words[:size, 0]] + tables[0][words[:size, 1]]
    for k in range(1, len(tables)):
        for column in words[k : k + size].T:
            out[:, k * FILTERS :] += tables[k][column]
    # A filter that starts in the padding would reach into the next text.
    out[words[:size, 0] == BUCKETS] = -np.inf
    return out


def score_texts(model: ToxicityModel, texts: Sequence[bytes]) -> np.ndarray:
    """The probability of each text being toxic; every word of a text counts."""
    tables = [model.embeddings @ f for f in model.filters]
    pooled = np.full((len(texts), len(model.biases)), -np.inf, np.float32)
    for first, last in blocks_of([len(t) for t in texts], BLOCK_BYTES):
        words, starts = word_buckets(texts[first:last])
        words = np.concatenate([words, np.full((GAP, 2), BUCKETS)])
        for at in range(0, starts[-1], BLOCK_WORDS):
            inside = starts[:-1][(starts[:-1] > at) & (starts[:-1] < at + BLOCK_WORDS)] - at
            best = np.maximum.reduceat(responses(tables, words[at : at + BLOCK_WORDS + GAP]), np.append(0, inside))
            owner = first + np.searchsorted(starts, at, side="right") - 1
            rows = slice(owner, owner + len(best))
            pooled[rows] = np.maximum(pooled[rows], best)
    return model.probability(pooled)


def _descend(weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
    """An Adagrad step on some rows of a weight array."""
    squares[rows] += gradient * gradient
    weights[rows] -= LEARNING_RATE * gradient / np.sqrt(squares[rows] + 1e-10)


def train(texts: Sequence[bytes], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the classifier to whole texts with labels 0 and 1."""
    random = np.random.default_rng(seed)
    normal = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    widest = len(WIDTHS) * FILTERS
    model = ToxicityModel(
        normal(BUCKETS + 1, DIMENSIONS), [normal(DIMENSIONS, widest - k * FILTERS) for k in range(len(WIDTHS))],
        np.zeros(widest, np.float32), normal(widest + 1),
    )
    model.embeddings[BUCKETS] = 0
    squares = [np.zeros_like(w) for w in (model.embeddings, *model.filters, model.biases, model.output)]
    words = [word_buckets([text])[0] for text in texts]
    steps = max(1, -(-len(words) // BATCH))
    for _ in range(max(EPOCHS, MIN_STEPS // steps) if words else 0):
        order = random.permutation(len(words))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            _step(model, squares, [words[i] for i in chosen], labels[chosen])
    return model


def _step(model: ToxicityModel, squares: list[np.ndarray], parts: list[np.ndarray], labels: np.ndarray) -> None:
    """One gradient step; only the words that give a filter its maximum learn from it."""
    words = np.concatenate([*parts, np.full((GAP, 2), BUCKETS)])
    found = responses([model.embeddings @ f for f in model.filters], words)
    ends = np.cumsum([len(part) for part in parts])
    best = np.stack([found[e - len(p) : e].argmax(axis=0) + e - len(p) for p, e in zip(parts, ends, strict=True)])
    pooled = found[best, np.arange(found.shape[1])]
    hidden = np.maximum(pooled + model.biases, 0)
    error = ((model.probability(pooled) - labels) / len(labels)).astype(np.float32)
    back = np.outer(error, model.output[:-1]) * (hidden > 0)
    to_filters, rows, to_rows = [], [], []
    for k, filters in enumerate(model.filters):
        used, part = words[best[:, k * FILTERS :] + k], back[:, k * FILTERS :]
        to_filters.append(np.einsum("djv,dj->vj", model.embeddings[used].sum(axis=2), part))
        rows.append(used.ravel())
        to_rows.append(np.repeat((part[:, :, None] * filters.T).reshape(-1, DIMENSIONS), 2, axis=0))
    touched, places = np.unique(np.concatenate(rows), return_inverse=True)
    to_embeddings = np.zeros((len(touched), DIMENSIONS), np.float32)
    np.add.at(to_embeddings, places, np.concatenate(to_rows))
    to_embeddings[touched == BUCKETS] = 0
    _descend(model.embeddings, squares[0], to_embeddings, touched)
    dense = [*to_filters, back.sum(axis=0), np.append(hidden.T @ error, error.sum()).astype(np.float32)]
    for weights, square, gradient in zip([*model.filters, model.biases, model.output], squares[1:], dense, strict=True):
        _descend(weights, square, gradient)


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the highest weighted F0.5, half-way to the next lower score.

    F0.5 counts precision more than recall: rejecting clean texts costs more than keeping toxic ones.
    """
    order = np.argsort(-scores, kind="stable")
    found = np.cumsum((weights * labels)[order])
    quality = found / (np.cumsum(weights[order]) + (weights * labels).sum() / 4)
    at = int(quality.argmax())
    below = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float(np.clip((scores[order[at]] + below) / 2, 0.05, 0.95))


def language_thresholds(scores: np.ndarray, labels: np.ndarray, langs: np.ndarray) -> dict[str, float]:
    """A threshold per language, and one for all others under ''.

    The other languages weigh in like ``SHARED_POSITIVES`` toxic texts, so a
    language moves away from the common threshold as its own texts grow in number.
    """
    thresholds = {"": best_threshold(scores, labels, np.ones(len(scores)))}
    for lang in sorted(set(langs) - {""}):
        own = langs == lang
        others = labels[~own].sum()
        weight = min(1.0, SHARED_POSITIVES / others) if others else 1.0
        thresholds[lang] = best_threshold(scores, labels, np.where(own, 1.0, weight))
    return thresholds


def _train_part(sample: pd.DataFrame) -> pd.DataFrame:
    """Train without one part of the sample and score that part; ``PARTS`` stands for no part."""
    sample = sample.sort_values(["doc_id", "text"])
    left_out = (sample["part"] == sample["without"]).to_numpy()
    texts, known = [text.encode("utf-8") for text in sample["text"]], sample["label"].to_numpy(np.float32)
    model = train([t for t, out in zip(texts, left_out, strict=True) if not out], known[~left_out])
    scores = score_texts(model, [t for t, out in zip(texts, left_out, strict=True) if out])
    weights = (model.embeddings, model.filters, model.biases, model.output)
    return pd.DataFrame({
        "without": [sample["without"].iloc[0]], "model": [b"" if left_out.any() else pickle.dumps(weights)],
        "langs": [sample["lang"].fillna("").to_numpy()[left_out]], "labels": [known[left_out].astype(float)], "scores": [scores],
    })


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = MAX_SAMPLE,
    max_text_bytes: int = MAX_TEXT_BYTES, max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on a sample of labelled documents and calibrate a threshold per language.

    ``labels`` has ``doc_id`` and ``toxic``; only rows for which ``usable``
    holds are read.  The sample has about ``max_rows`` texts of up to
    ``max_text_bytes`` and ``max_bytes`` in all, so one task can hold it.
    Thresholds are set on every text of the sample, each scored by a model that was trained
    without it; these models and the final one are trained in parallel tasks.
    Without labels of both kinds every score is 0 and nothing is rejected.
    """
    sample = labelled_sample(docs, labels, "toxic", usable, max_rows, max_text_bytes, max_bytes)
    if sample.select("label").distinct().count() < 2:
        zero = train([], np.zeros(0, np.float32))
        zero.output[:] = [0.0] * (len(zero.output) - 1) + [-50.0]
        return zero
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")
    every = sample.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(PARTS))).alias("without"))
    # The final model is the only one that comes back.
    trained = every.groupBy("without").applyInPandas(
        _train_part, "without int, model binary, langs array<string>, labels array<double>, scores array<double>"
    ).toPandas().sort_values("without")
    model = ToxicityModel(*pickle.loads(trained["model"].iloc[-1]))
    scores, truth, langs = (np.concatenate(list(trained[c])) for c in ("scores", "labels", "langs"))
    model.thresholds = language_thresholds(scores, truth, langs)
    return model


def _score(model: ToxicityModel) -> Column:
    """The probability that the row's ``text`` is toxic."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(score_texts(model, batch.tolist()), dtype="float64")

    return scores(utf8(F.col("text")))


def _threshold(docs: DataFrame, model: ToxicityModel) -> Column:
    general = F.lit(model.thresholds[""])
    threshold = general
    if "lang" in docs.columns:
        for lang, value in model.thresholds.items():
            threshold = F.when(F.col("lang") == lang, F.lit(value)).otherwise(threshold) if lang else threshold
    return threshold


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic``, whether it reaches the threshold of the row's ``lang``.

    Only the text enters the score.  NULL and empty texts are scored like a
    text without any known word.  All rows and other columns are kept, but for
    columns named like the two new ones, which are replaced.
    """
    scored = docs.drop("toxicity", "toxic").withColumn("toxicity", _score(model))
    return scored.withColumn("toxic", F.col("toxicity") >= _threshold(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Only the documents below the threshold of their ``lang``, with all their own columns as they were."""
    return docs.where(_score(model) < _threshold(docs, model))
