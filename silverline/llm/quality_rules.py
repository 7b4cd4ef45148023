"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text of one row, so the
filter reads each document once, shuffles nothing and runs no user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WHITE_SPACE, let, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as by this at or be are from an "
    "der die und das den von zu mit sich des auf ist ein dem nicht es für im "
    "le la les et des un une du est que qui dans pour sur au par "
    "el los las y que en del se por con una su para"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; a missing bound is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Measures are the counts and ratios that :func:`measured` adds.
RULES = (
    Rule("mean_word_length", "mean_word_chars", 2.0, 12.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "dup_line_share", high=0.3),
)


def _repeated_window_words(word_list: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more in the text."""

    def covered(starts: Column) -> Column:
        # Windows overlap: each repeated one adds the words up to the next one's start.
        gaps = F.transform(
            starts,
            lambda start, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))),
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated_starts(pairs: Column) -> Column:
        same = lambda pair, i: F.coalesce(F.get(pairs, i)["h"] == pair["h"], F.lit(False))
        hits = F.filter(pairs, lambda pair, i: same(pair, i + 1) | ((i > 0) & same(pair, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(hits, lambda pair: pair["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        heavy = let(let(pairs, repeated_starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(heavy)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(word_list) - REPEAT_WINDOW),
        lambda i: F.xxhash64(*[F.get(word_list, i + k) for k in range(REPEAT_WINDOW)]),
    )
    return F.when(F.size(word_list) < REPEAT_WINDOW, F.lit(0).cast("long")).otherwise(let(windows, count))


def _counts(text: Column) -> Column:
    """A struct with the counts that every measure is derived from."""

    def of_words(word_list: Column) -> Column:
        def of_joined(joined: Column) -> Column:
            return F.struct(
                F.size(word_list).cast("long").alias("n_words"),
                F.char_length(joined).cast("long").alias("word_chars"),
                (F.char_length(joined) - F.char_length(F.translate(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                _repeated_window_words(word_list).alias("n_repeat_words"),
                F.size(F.filter(word_list, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            )

        return let(F.array_join(word_list, ""), of_joined)

    return let(words(text), of_words)


def _line_counts(text: Column) -> Column:
    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return let(F.filter(lines, lambda line: F.length(F.regexp_replace(line, WHITE_SPACE, "")) > 0), of_lines)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by a struct ``measures`` with its counts and ratios."""
    counted = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != text],
        _counts(F.col(text)).alias("__words"),
        _line_counts(F.col(text)).alias("__lines"),
    )
    w, line = F.col("__words"), F.col("__lines")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    return counted.withColumn(
        "measures",
        F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            w["n_symbols"].alias("n_symbols"),
            line["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            share(w["word_chars"], w["n_words"]).alias("mean_word_chars"),
            share(w["n_symbols"], w["n_words"]).alias("symbols_per_word"),
            share(w["n_stop_words"], w["n_words"]).alias("stop_word_share"),
            share(line["n_dup_lines"], line["n_lines"]).alias("dup_line_share"),
        ),
    ).drop("__words", "__lines")


def broken_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a row's measures break, as one expression."""
    checks = []
    for rule in rules:
        value = measures[rule.measure]
        low = F.lit(False) if rule.low is None else value < rule.low
        high = F.lit(False) if rule.high is None else value > rule.high
        checks.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``measures`` and ``broken_rules`` to every document, dropping its text.

    NULL and blank texts have zero counts and zero ratios and so break the
    rules with a lower bound.  Repeated rows are judged one by one; an empty
    table stays empty.  Existing columns named ``measures`` or
    ``broken_rules`` are replaced.
    """
    kept = docs.drop("measures", "broken_rules")
    return measured(kept, text).withColumn("broken_rules", broken_rules(F.col("measures"), rules))
