"""Group the spelling variants of words: which rare words are one typing error away from a frequent one.

Near words differ by one inserted, deleted or replaced letter.  They are found
with asymmetric chunks: the shorter word (or, at equal length, either one) is
cut into two disjoint chunks, and one error leaves one of the two whole.  The
other word holds that chunk at the same place, or one place further on where
it is longer, so its positional grams are made only for these places.  The half
with the error is cut in two again, so a join key holds three quarters of a
word and few words share it, even where many begin or end alike.  Candidates
are verified by their exact edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 4


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """One row (``doc_id``, ``word``) per longest run of letters of at least ``min_length`` in every whole text.

    Only A-Z are put in lower case.  NULL and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", ascii_lower(F.col("run")).alias("word"))


def count_words(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """The distinct words (``word``, ``n``) of at least ``min_length`` letters that occur ``min_count`` times or more."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _keys(length: Column, extra: int) -> Column:
    """A key per part that may hold the error: a hash of all else.

    ``length`` is the shorter word's length and ``extra`` how many letters the
    given word has more.
    """
    ends = [F.floor(length * i / PARTS).cast("int") for i in range(PARTS + 1)]
    word = F.col("word")
    return F.array(*[
        F.xxhash64(length, F.lit(i), F.substring(word, F.lit(1), ends[i]), F.substring(word, ends[i + 1] + 1 + extra, F.length(word)))
        for i in range(PARTS)
    ])


def near_pairs(counts: DataFrame) -> DataFrame:
    """All pairs of words one letter apart, once each: ``word``, ``n``, ``other``, ``other_n``; ``other`` is never shorter."""
    length = F.char_length("word")
    chunks = counts.select("word", "n", F.explode(_keys(length, 0)).alias("key"))
    grams = chunks.union(counts.where(length > 1).select("word", "n", F.explode(_keys(length - 1, 1)).alias("key")))
    grams = grams.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "key")
    once = (F.char_length("other") > length) | (F.col("word") < F.col("other"))
    verified = F.levenshtein(F.col("word"), F.col("other"), 1) == 1
    # A letter next to equal ones may have been inserted in more than one part, which finds the pair again.
    return chunks.join(grams, "key").where(once & verified).drop("key").distinct()


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """The last form of every word that has one: ``word``, ``root``.

    Every step multiplies the count by ``ratio`` at least, which bounds the
    chain; each pass doubles the number of steps followed.
    """
    top = forms.agg(F.max("form_n")).first()[0] or 0
    roots = forms.select("word", F.col("form").alias("root"))
    steps = 1
    while ratio ** (steps + 1) <= top:
        further = roots.select(F.col("word").alias("__word"), F.col("root").alias("__root"))
        roots = stored(
            roots.join(further, F.col("root") == F.col("__word"), "left").select("word", F.coalesce("__root", "root").alias("root")),
            "spelling-roots",
        )
        steps *= 2
    return roots


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """The likely intended form of every word.

    ``counts`` has distinct words (``word``) with their number of occurrences
    (``n``).  A word's ``form`` is the most frequent word one letter apart
    (ties: the first in code-point order) if that is at least ``ratio`` times
    as frequent, else NULL; ``form_n`` is its count, ``n_near`` the number of
    words one letter apart and ``root`` the end of the chain of forms, the word
    itself without one.  Every word gives one row; other columns are dropped,
    NULL words too.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could go round in circles")
    counts = stored(counts.select("word", "n").where("word is not null"), "word-counts")
    pairs = stored(near_pairs(counts), "near-words")
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    nearest = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("n")
    judged = counts.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, form_n).alias("form_n"),
    )
    judged = stored(judged, "spelling-forms")
    roots = _roots(judged.where("form is not null"), ratio)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
