"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silverline.llm import jobs, spelling


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if _one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None)
    return out


def _grouped(spark, counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), ratio).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    # Made-up words over few letters, so that many are near each other, with chains of ever more frequent forms.
    pick = random.Random(5)
    counts = {"".join(pick.choice("abé") for _ in range(pick.randint(1, 8))): 10 ** pick.randint(0, 9) for _ in range(700)}
    counts |= {"a" * k: 10**k for k in range(1, 12)} | {"x" * 40: 3, "x" * 41: 30}
    want = _brute(counts)
    assert _grouped(spark, counts) == want
    assert any(root != form and form for form, root, *_ in want.values())


def test_variants_in_a_crowd_that_shares_most_letters(spark):
    pick = random.Random(6)
    counts = {"commonbeginning" + "".join(pick.choice("abcdefgh") for _ in range(4)) + "end": pick.randint(1, 500) for _ in range(600)}
    assert _grouped(spark, counts, 2) == _brute(counts, 2)


def test_words_of_odd_texts(spark):
    texts = [None, "", "123 -- ×÷", "ABC Äbc abcdefgāxyzabcd", "İstanbul straße " + "z" * 5000, "same Same same"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(5, texts[5], "mine")], "doc_id long, text string, word string")
    for shortest in (1, 4):
        want = Counter()
        for text in [*texts, texts[5]]:
            for run in re.findall(f"[A-Za-zÀ-ÿ]{{{shortest},}}", text or ""):
                want["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
        got = spelling.count_words(spelling.text_words(docs, shortest), shortest, 1).collect()
        assert {r.word: r.n for r in got} == want


def test_no_words_and_missing_words(spark):
    assert _grouped(spark, {}) == {}
    counts = spark.createDataFrame([(None, 5, "x"), ("solitary", 1, "x")], "word string, n long, key string")
    assert [tuple(r) for r in spelling.spelling_variants(counts).collect()] == [("solitary", None, "solitary", 1, 0, None)]
    with pytest.raises(ValueError):
        spelling.spelling_variants(counts, 1)


def test_every_counted_word_gets_a_row(spark, small):
    docs = jobs.read_table(spark, small, "documents")
    counts = spelling.count_words(spelling.text_words(docs, 7), 7, 2)
    grouped = spelling.spelling_variants(counts)
    assert grouped.count() == counts.count() > 100
    assert grouped.where(F.col("form").isNotNull() & (F.col("form_n") < 10 * F.col("n"))).count() == 0
