"""Corpus operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from silverline.llm import (
    decontamination,
    jobs,
    line_dedup,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    substrings,
    toxicity,
    url_filter,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string"
SPACE = re.compile("[^\x20\x09-\x0d]+")


def _words(seed: int, n: int) -> str:
    """Made-up filler words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(3)) for _ in range(n))


def _odd_rows() -> list[tuple]:
    """Invented documents: missing and blank values, copies, shared passages and a very long text."""
    shared = _words(1, 60)
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, " \t\n\x0b ", "en", "b"), (4, "one", None, "a"),
        (5, shared, "en", "a"), (6, shared, "en", "b"), (6, shared, "en", "b"),
        (7, _words(2, 30) + "\n" + shared + "\n" + _words(3, 30), "de", "c"),
        (8, "ab" * 400, "en", None), (9, "x " * 300, "en", "a"), (10, "ünï\u2028códe\x1cé 😀 " * 30, "fr", "c"),
        (11, _words(4, 20_000), "en", "a"), (12, _words(5, 40) + shared[40:330] + _words(6, 9), "es", "b"), (None, shared, "en", "a"),
    ]
    return rows + [(i, _words(i, 40) + "\nthe same footer line\n" + _words(i + 50, 9), "en", f"s{i}") for i in range(20, 34)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(_odd_rows(), SCHEMA)


def _clashing(df):
    """The table with extra columns named like those that operators add or use."""
    names = ["hash", "size", "anchor", "measures", "toxicity", "quality", "fingerprint", "repeats", "doc_key", "pos", "label"]
    return df.withColumns({n: F.lit("mine") for n in names})


def _brute_repeats(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(1 for k, _ in itertools.groupby(gone) if k)
        out.append((sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("crowd", "group"), [(1 << 20, 1 << 21), (1 << 20, 1), (1, 1)])
def test_repeated_substrings_are_cut_byte_for_byte(spark, monkeypatch, crowd, group):
    monkeypatch.setattr(substrings, "MAX_CROWD_BYTES", crowd)
    monkeypatch.setattr(substrings, "GROUP_BYTES", group)
    pick = random.Random(3)
    pieces = [_words(s, 80) for s in range(4)] + ["ab" * 150, "z" * 230, "ü" * 150]
    texts = [None, "", "short"]
    for _ in range(60):
        parts = []
        for _ in range(pick.randrange(1, 5)):
            piece = pick.choice(pieces)
            a = pick.randrange(len(piece))
            parts += [_words(pick.randrange(10_000), pick.randrange(0, 30)), piece[a : a + pick.randrange(100, 600)]]
        texts.append("".join(parts))
    texts += texts[-2:]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.cut_repeats(df).collect()}
    want = _brute_repeats([(t or "").encode() for t in texts], 200)
    assert [got[i] for i in range(len(texts))] == want
    assert sum(1 for n, _, _ in want if n) > 20


def test_long_repetitive_texts_are_cut_exactly(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_CROWD_BYTES", 30_000)
    texts = ["ab" * 20_000, "x" + "ab" * 9_000 + "y", _words(1, 30) + "abc" * 5_000, "abc" * 60 + "q" + "abc" * 70, _words(2, 40) * 30, "z" * 201]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.cut_repeats(df).collect()}
    assert [got[i] for i in range(len(texts))] == _brute_repeats([t.encode() for t in texts], 200)


def test_refined_buckets_hold_the_strings_that_occur_twice():
    import numpy as np

    pick = random.Random(11)
    for _ in range(200):
        length = pick.choice([64, 65, 100, 200, 300])
        seeds = [bytes(pick.choices(b"ab", k=pick.randint(1, 500))) for _ in range(3)]
        data = b"".join(pick.choice(seeds)[pick.randrange(5) :] for _ in range(pick.randint(1, 8)))
        marks = np.array([pick.random() < 0.8 and i + length <= len(data) for i in range(len(data))], bool)
        if len(data) < length:
            continue
        seen = Counter(data[i : i + length] for i in np.flatnonzero(marks))
        want = [i for i in np.flatnonzero(marks) if seen[data[i : i + length]] > 1]
        assert substrings.repeated_starts(np.frombuffer(data, np.uint8), marks, length).tolist() == want


def test_texts_read_in_parts_and_together_give_the_same_repeats(spark, monkeypatch):
    shared = _words(1, 300)
    texts = [_words(2, 90) + shared, "short", shared[100:] + _words(3, 500), "", _words(4, 600) + shared[:900]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = _brute_repeats([t.encode() for t in texts], 200)
    for part in (300, 5000, 1 << 18):
        monkeypatch.setattr(substrings, "PART_BYTES", part)
        got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.cut_repeats(df).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_repeats_in_odd_rows(odd):
    rows = _odd_rows()
    want = _brute_repeats([(r[1] or "").encode() for r in rows], 200)
    got = substrings.cut_repeats(_clashing(odd)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "anchor").collect()
    as_key = lambda r: tuple(map(str, r))
    assert sorted(((r[0], len((r[1] or "").encode()), *w, "mine") for r, w in zip(rows, want, strict=True)), key=as_key) == sorted(
        ((r[0], r[1], r[2], r[3], bytes(r[4]), r[5]) for r in got), key=as_key
    )


def _rule_counts(text: str | None) -> tuple:
    text = text or ""
    words = SPACE.findall(text)
    lines = [line for line in text.split("\n") if SPACE.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    joined = "".join(words)
    return len(words), len(joined), sum(c in "#*$%&|<>" for c in joined), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_brute_force(spark, medium):
    docs = jobs.read_table(spark, medium, "documents").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a b c d e a b c d e f"), (-4, "# $\n# $\n \n \n"), (-5, "a " * 50)], docs.schema)
    docs = docs.union(extra)
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: tuple(r.measures)[:5] for r in quality_rules.judge_quality(docs).collect()}
    assert got == {i: _rule_counts(t) for i, t in texts.items()}


def test_quality_rules_agree_with_most_labels(spark, medium):
    judged = jobs.rule_based_quality(spark, medium).join(jobs.read_table(spark, medium, "labels"), "doc_id")
    rates = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.9 and rates[0] < 0.2


def test_quality_rules_keep_clashing_columns_and_empty_tables(odd):
    judged = quality_rules.judge_quality(_clashing(odd))
    assert judged.count() == len(_odd_rows()) and judged.select("hash").distinct().collect()[0][0] == "mine"
    assert quality_rules.judge_quality(odd.limit(0)).count() == 0


def _brute_fingerprint(text: str | None) -> int:
    from xxhash import xxh64_intdigest

    words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_groups(prints: list[tuple], distance: int) -> dict:
    """The smallest id reachable, by union-find over all pairs of fingerprints."""
    distinct = sorted({f for _, f in prints})
    parent = {f: f for f in distinct}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a, b in itertools.combinations(distinct, 2):
        if (a ^ b).bit_count() <= distance:
            parent[root(a)] = root(b)
    smallest = defaultdict(lambda: None)
    for i, f in prints:
        if i is not None:
            smallest[root(f)] = i if smallest[root(f)] is None else min(i, smallest[root(f)])
    return {(i, f"{f:016x}"): smallest[root(f)] for i, f in prints}


def test_simhash_groups_match_brute_force(spark, medium, odd):
    docs = jobs.read_table(spark, medium, "documents").select("doc_id", "text").union(odd.select(F.col("doc_id") - 100, "text"))
    want = _brute_groups([(r.doc_id, _brute_fingerprint(r.text)) for r in docs.collect()], 2)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.fingerprint): r.component_id for r in got} == want
    assert len(got) == docs.count()


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_all_fingerprints_within_the_radius(spark, radius):
    pick = random.Random(radius)
    centres = [pick.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in set(pick.choices(range(64), k=pick.randrange(5)))) for c in centres for _ in range(25)}
    df = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(df, radius).collect()]
    assert all((a ^ b).bit_count() <= 2 * radius for a, b in links)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[root(a)] = root(b)
    got = defaultdict(set)
    for v in values:
        got[root(v)].add(v)
    want = defaultdict(set)
    for (v, _), group in _brute_groups([(v, v) for v in values], radius).items():
        want[group].add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_masks_cover_every_pair_of_bits():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for bits in itertools.combinations(range(0, 64, 3), radius):
            assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_one_document_of_each_group_stays(odd):
    kept = simhash.keep_one_of_each_group(_clashing(odd))
    ids = [r.doc_id for r in kept.collect()]
    assert 5 in ids and 6 not in ids and 1 in ids and 2 not in ids and 11 in ids
    assert simhash.keep_one_of_each_group(odd.limit(0)).count() == 0


def test_rows_are_judged_by_id_and_text(spark):
    # Made-up rows: copies without an id, a repeated row, and two texts under one id.
    a, b, c, d = (_words(i, 40) for i in range(4))
    rows = [(1, a), (1, a), (None, a), (2, a), (2, b), (None, c), (None, c), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each_group(docs).collect()]
    assert Counter(kept) == Counter([(1, a), (2, b), (None, c), (3, d)])
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, a), (2, c)], "item_id long, text string"))
    assert [tuple(r) for r in clean.orderBy("doc_id").collect()] == [(2, b), (3, d)]


def test_shared_lines_stay_in_one_document_only(odd):
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(_clashing(odd), F.col("source")).collect()}
    footer = "the same footer line"
    assert footer in got[20].text and got[20].n_removed_lines == 0
    for i in range(21, 34):
        assert footer not in got[i].text and got[i].n_removed_lines == 1 and got[i].text.count("\n") == 1
    before = {r[0]: r[1] for r in _odd_rows()}
    assert all(got[i].text == before[i] for i in before if i is None or i < 20)
    assert line_dedup.drop_shared_lines(odd.limit(0), F.col("source")).count() == 0


def test_shared_lines_of_one_or_two_words_are_cut(spark):
    # Made-up pages with a menu of short lines between blank ones.
    rows = [(i, f"Home\n\nLog in\n \t\n{_words(i, 12)}", f"site{i}") for i in range(12)]
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source")).collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].text == f"\n \t\n{_words(i, 12)}" and got[i].n_removed_lines == 2 for i in range(1, 12))


def test_license_lines_on_a_few_sites_are_cut(spark, medium):
    docs = jobs.shared_line_removal(spark, medium)
    for line in ("Released under the MIT License.", "This work is licensed under the GNU General Public"):
        assert jobs.read_table(spark, medium, "documents").where(F.col("text").contains(line)).count() > 1
        assert docs.where(F.col("text").contains(line)).count() == 1


def test_line_spread_is_exact_near_the_threshold(spark):
    rows = [(i * 100 + k, f"line number {i} here", f"site{k}") for i in (8, 9, 10, 11, 12) for k in range(i)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cut = line_dedup.drop_shared_lines(docs, F.col("source"), min_sites=10).where("n_removed_lines > 0")
    counts = Counter(r.doc_id // 100 for r in cut.collect())
    assert counts == {10: 9, 11: 10, 12: 11}


def _brute_targets(sizes: dict) -> dict:
    """Share the total by weight, again and again, until no source is above three times its size."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3.0 * sizes[s] for s in over}


def test_mix_meets_the_targets(spark):
    pick = random.Random(5)
    sources = ["b", "a", None, "Z", "é", "zz", "tiny"]
    rows = [(i, pick.choice(sources[:6]) if i else "tiny", pick.randrange(0, 400), pick.getrandbits(63) * pick.choice((1, -1))) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, hash long")
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size
    want = _brute_targets(sizes)
    got = mixing.mix_sources(df).collect()
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] and r.repeats <= 3
        taken[r.source] += r.repeats * r.size
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 200 for s in sizes)


def test_mix_targets_of_tied_sources(spark):
    # Sizes in proportion to the weights reach their limits together; small sources reach them first.
    for sizes in ({"a": 500, "b": 200}, {"a": 500, "b": 200, "c": 100}, {"a": 5, "b": 2, "c": 1, "d": 9000}, {"a": 10, "b": 4, "c": 7000, "d": 10}, {"a": 0, "b": 0}):
        for repeats in (3.0, 1.0):
            df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
            got = {r.source: r.target for r in mixing.source_targets(df, max_repeats=repeats).collect()}
            want = _brute_targets(sizes) if repeats == 3 else sizes
            assert got == pytest.approx(want) and min(got.values()) >= 0


def test_mix_of_odd_rows(odd):
    sizes = jobs.document_sizes(odd)
    got = mixing.mix_sources(sizes.withColumn("target", F.lit("mine")))
    assert got.count() == len(_odd_rows()) and got.where("repeats is null or repeats < 0 or repeats * size > 3 * size").count() == 0
    assert mixing.mix_sources(jobs.document_sizes(odd.limit(0))).count() == 0


def _brute_url(url: str | None, rules) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, None
    host = re.split("[/?#]", url.split("://", 1)[1])[0]
    path = re.split("[?#]", url.split("://", 1)[1][len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_url_rules_and_list(spark, medium):
    urls = [r.url for r in jobs.read_table(spark, medium, "pages").select("url").collect()]
    urls += [None, "", "no scheme", "http://", "HTTP://Example.ORG", "http://Example.ORG/es/x?q#f", "http://badexample.org/es/1", "x://a://b/c",
             "http://news.net/a\nb", "http://www.News.net/a/?x", "http://news.net/a", "http://İ.net/?q", "http://example.org?x/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://news.net/a#top",), (None,), ("nothing",), ("https://news.net/a/",)], "url string")
    for blocks in (1, 1024):
        got = {r.page_id: r for r in url_filter.filter_urls(pages, jobs.URL_RULES, listed, blocks).collect()}
        assert len(got) == len(urls)
        for i, url in enumerate(urls):
            host, path, rule, verdict = _brute_url(url, jobs.URL_RULES)
            named = host.removeprefix("www.") + path.rstrip("/") == "news.net/a"
            assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
            assert got[i].verdict == (verdict or ("block" if named else "allow")), url


def test_listed_urls_on_ordinary_hosts_are_blocked(spark, medium, tmp_path):
    free = jobs.url_verdicts(spark, medium).where("rule is null and verdict = 'allow'").select("page_id")
    page = jobs.read_table(spark, medium, "pages").join(free, "page_id").select("page_id", "url").orderBy("page_id").first()
    spark.createDataFrame([(page.url,)], "url string").write.parquet(f"{tmp_path}/list")
    blocked = jobs.url_verdicts(spark, medium, f"{tmp_path}/list").where("rule is null and verdict = 'block'").collect()
    assert page.page_id in {r.page_id for r in blocked}


def test_urls_and_lines_with_long_runs_take_time_in_proportion(spark):
    text = "a" + " " * 1_000_000 + "b"
    docs = spark.createDataFrame([(i, text, f"s{i}") for i in range(6)], "doc_id long, text string, source string")
    start = time.perf_counter()
    assert line_dedup.drop_shared_lines(docs, F.col("source")).agg(F.sum("n_removed_lines")).first()[0] == 5
    url = "http://a.b/" + "/" * 1_000_000 + "c"
    assert spark.createDataFrame([(url,)], "url string").select(F.length(url_filter.canonical_url(F.col("url")))).first()[0] == 1_000_005
    assert time.perf_counter() - start < 20


def test_pages_of_unwanted_hosts_are_blocked(spark, medium):
    undecided = jobs.url_verdicts(spark, medium).where("rule is null")
    unwanted = F.col("host").rlike("casino-win|free-bets|cheap-pills|ads-track|spam-farm|adult-x")
    assert undecided.where(unwanted).count() > 5
    assert undecided.where(unwanted != (F.col("verdict") == "block")).count() == 0


def test_archives_round_trip(spark, medium):
    html = "<p>" + "words " * 30
    extra = [(-1, "http://a/\r\nb ü", html), (-2, None, html), (-3, "http://c", None), (-4, "http://d", ""), (-5, "x", "\r\n\r\nWARC/1.1\r\n\r\n"), (None, "y", html)]
    pages = jobs.read_table(spark, medium, "pages").select("page_id", "url", "html")
    pages = pages.union(spark.createDataFrame(extra, pages.schema))
    rows = pages.collect()
    first = {}
    for r in rows:
        if r.page_id is not None:
            first[r.html or ""] = min(r.page_id, first.get(r.html or "", r.page_id))
    index = warc.write_archives(pages)
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(rows)
    for r in rows:
        payload, record = (r.html or "").encode(), got[r.page_id]
        again = r.page_id is not None and len(payload) >= 100 and first[r.html or ""] != r.page_id
        assert record.url == r.url and record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (record.record_type, record.refers_to) == (("revisit", first[r.html]) if again else ("response", None))
        assert again or bytes(record.payload) == payload
    some = warc.read_records(index.where("page_id % 7 = 3")).collect()
    assert {r.page_id for r in some} == {r.page_id for r in rows if r.page_id is not None and r.page_id >= 0 and r.page_id % 7 == 3}


def test_edited_benchmark_items_are_found(spark):
    pick = random.Random(9)
    items = [(i, _words(1000 + i, pick.randrange(15, 60))) for i in range(60)] + [(100, "too short"), (101, None)]
    docs, planted = [(-1, None), (-2, ""), (-3, _words(7, 500))], {}
    for i, text in items[:60]:
        words = text.split()
        for _ in range(int(0.2 * len(words))):
            at = pick.randrange(len(words))
            kind = pick.randrange(3)
            words[at : at + (kind < 2)] = [] if kind == 0 else [_words(pick.randrange(10**6), 1).upper()]
        docs.append((i, _words(i, 50) + " " + " ".join(words) + ", too short " + _words(i + 99, 50)))
        planted[i] = i
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    right = {(r.doc_id, r.item_id) for r in found}
    short = {(i, 100) for i in planted}
    assert short <= right <= short | set(planted.items()) and len(right - short) >= 0.9 * len(planted)
    assert decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_short_items_are_found(spark):
    # Made-up questions and answers.
    items = [(1, "Who wrote it?"), (2, "yes"), (3, "yes"), (4, "How far is the moon?"), (5, " ?"), (6, _words(1, 20))]
    docs = [(1, "He asked: who wrote it? Who wrote it!"), (2, "How far is moon"), (3, "Oh, YES"), (4, "who wrote"), (5, "it " + _words(1, 20))]
    docs, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    # Five words have one edit to spare, fewer have none.
    assert sorted(map(tuple, found)) == [(1, 1, 2, 0, 3), (2, 4, 0, 1, 5), (3, 2, 1, 0, 1), (3, 3, 1, 0, 1), (5, 6, 1, 0, 20)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {1, 3, 4}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, 3).collect()} == {3, 4}


def _with_edits(words: list[str], kind: str, edits: int, pick: random.Random) -> list[str]:
    """Swap, leave out or add made-up words at different places."""
    out = list(words)
    for at in sorted(pick.sample(range(len(words)), edits), reverse=True):
        new = [] if kind == "left out" else [_words(pick.randrange(10**6), 1).upper()]
        out[at : at + (kind != "added")] = new
    return out


@pytest.mark.parametrize("kind", ["swapped", "left out", "added"])
@pytest.mark.parametrize("length", [5, 7, 8, 15, 30, 60, 61, 200, 400])
def test_most_edited_copies_are_found_at_every_length(length, kind):
    pick = random.Random(length)
    items = [(i, _words(2000 + i, length).encode()) for i in range(200)]
    index = decontamination.ItemIndex(items, decontamination.MIN_SIMILARITY, decontamination.repetitions())
    copies = [
        " ".join([_words(i, 50), *_with_edits(text.decode().split(), kind, decontamination.edit_budget(length), pick), _words(i + 99, 50)]).encode()
        for i, text in items
    ]
    found = {(text, index.items[item][0]) for text, item, *_ in index.matches(index.numbered(decontamination.hash_words(copies)))}
    assert sum((i, i) in found for i in range(200)) >= 194


def _edits_within(item: list[str], text: list[str]) -> int:
    """The fewest word edits that turn some run of the text into the item."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (word != other), above[j] + 1, row[j - 1] + 1))
    return min(row)


def test_found_items_equal_a_search_of_all_edits(spark):
    pick = random.Random(21)
    names = [_words(i, 1) for i in range(12)]
    items = [(i, " ".join(pick.choices(names, k=pick.choice([1, 4, 5, 6, 8, 10, 15])))) for i in range(25)]
    docs = [(i, " ".join(pick.choices(names, k=40) + _with_edits(pick.choice(items)[1].split(), pick.choice(["swapped", "left out", "added"]), 1, pick)))
            for i in range(40)]
    found = decontamination.find_benchmark_items(*(spark.createDataFrame(t, f"{k} long, text string") for t, k in ((docs, "doc_id"), (items, "item_id"))))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    want = {
        (d, i) for d, text in docs for i, item in items
        if _edits_within(item.lower().split(), text.lower().split()) <= decontamination.edit_budget(len(item.split()))
    }
    assert got <= want and len(got) >= 0.97 * len(want) > 20


def test_exact_benchmark_items_are_all_found(spark, medium):
    benchmark = [(r.item_id, r.text) for r in jobs.read_table(spark, medium, "benchmark").collect()]
    docs = jobs.read_table(spark, medium, "documents").collect()
    want = {(d.doc_id, i) for d in docs for i, text in benchmark if len(text.split()) >= 8 and text in (d.text or "")}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, medium).collect()}
    assert want and want <= found


def test_every_language_gets_a_threshold_that_catches_its_toxic_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (jobs.read_table(spark, folder, name) for name in ("documents", "labels"))
    model = jobs.toxicity_model(docs, labels)
    assert set(model.thresholds) == {"", "de", "en", "es", "fr"} and len(set(model.thresholds.values())) > 2
    known = labels.where(F.col("toxic").isNotNull() & jobs.is_held_out(F.col("doc_id"))).withColumnRenamed("toxic", "label").select("doc_id", "label")
    found = toxicity.score_toxicity(docs.join(known, "doc_id"), model).groupBy("lang").agg(
        F.sum(F.when(F.col("toxic"), F.col("label"))).alias("caught"), F.sum("label").alias("all"), F.count_if(F.col("toxic") & (F.col("label") == 0)).alias("wrong")
    ).collect()
    assert all(r.caught >= 0.25 * r["all"] and r.wrong <= 0.2 * r["all"] + 1 for r in found), found


def test_text_scores_equal_a_plain_convolution():
    import numpy as np

    pick = random.Random(2)
    texts = [" ".join(pick.choices(["good", "bad", "ugly", "word", "Other", "more"], k=pick.choice([0, 1, 2, 3, 9, 40]))).encode() for _ in range(60)]
    model = toxicity.train(texts, np.array([b"bad ugly" in t for t in texts], np.float32))
    for text, score in zip(texts, toxicity.score_texts(model, texts), strict=True):
        vectors = [model.embeddings[a] + model.embeddings[b] for a, b in toxicity.word_buckets([text])[0]]
        strongest = [-np.inf] * len(model.biases)
        for at in range(len(text.split())):
            for column in range(len(model.biases)):
                width = toxicity.WIDTHS[column // toxicity.FILTERS]
                reply = sum(float(vectors[at + k] @ model.filters[k][:, column - k * toxicity.FILTERS]) for k in range(width))
                strongest[column] = max(strongest[column], reply)
        hidden = np.maximum(np.array(strongest) + model.biases, 0)
        assert score == pytest.approx(1 / (1 + np.exp(-(hidden @ model.output[:-1] + model.output[-1]))), abs=1e-4)


def test_quality_weights_equal_a_direct_ridge_solution(spark):
    import numpy as np

    rows = [(i, _words(i, 20 + i % 50) + (" !!! $$$" * (i % 7)), int(i % 7 < 3)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "en") for i, t, _ in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    model = quality_model.fit_quality(docs, labels, F.lit(True))
    part = {r.doc_id: r.part for r in docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(quality_model.CALIBRATION_PARTS)).alias("part")).collect()}
    used = [(t, y) for i, t, y in rows if part[i] > 0]
    x = model.features(np.array([quality_model.document_statistics(t.encode()) for t, _ in used]))
    penalty = quality_model.RIDGE * len(used) / 10
    direct = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ np.array([y for _, y in used], float))
    assert np.allclose(x @ direct, x @ model.weights, atol=1e-6)


def test_shared_lines_equal_a_count_of_sites(spark):
    pick = random.Random(13)
    lines = [f"line {i}" for i in range(60)] + ["", "  ", "one"]
    rows = [(i, "\n".join(pick.choice(lines) + " " * pick.randrange(3) for _ in range(pick.randrange(12))), f"s{pick.randrange(25)}") for i in range(300)]
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for pos, line in enumerate(text.split("\n")):
            if line.strip():
                sites[line.strip()].add(site)
                first.setdefault(line.strip(), (i, pos))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for least in (5, 12):
        want = {
            i: "\n".join(line for pos, line in enumerate(text.split("\n")) if len(sites[line.strip()]) < least or first[line.strip()] == (i, pos) or not line.strip())
            for i, text, _ in rows
        }
        got = line_dedup.drop_shared_lines(docs, F.col("source"), least).collect()
        assert {r.doc_id: r.text for r in got} == want


def _auc(pairs: list[tuple[float, int]]) -> float:
    good, bad = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.9)])
def test_classifiers_rank_held_out_documents(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    labels = jobs.read_table(spark, folder, "labels").select("doc_id", F.col(label).alias("truth"))
    scored = job(spark, folder)
    held = scored.where("held_out").join(labels, "doc_id").collect()
    assert _auc([(r.score, r.truth) for r in held]) > least
    assert all(0 <= r.score <= 1 for r in held)


def test_classifiers_score_odd_rows(odd, spark):
    # Invented labels: every document that says "grubble" is marked.
    rows = [(i, _words(i, 30) + (" grubble" if i % 3 == 0 else ""), "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 > 0)) for i in range(300)], "doc_id long, toxic int, quality int")
    yes = F.lit(True)
    for fit, score, column in (
        (toxicity.fit_toxicity, toxicity.score_toxicity, "toxicity"), (quality_model.fit_quality, quality_model.score_quality, "quality")
    ):
        for known in (labels, labels.limit(0)):
            scored = score(_clashing(odd), fit(docs, known, yes))
            assert scored.count() == len(_odd_rows())
            assert scored.where(F.col(column).between(0, 1)).count() == len(_odd_rows())
            assert score(odd.limit(0), fit(docs, known, yes)).count() == 0


def test_isotonic_steps_never_fall():
    import numpy as np

    raw, values = quality_model.isotonic_steps(np.array([3.0, 1.0, 2.0, 4.0, 5.0]), np.array([0.0, 0.0, 1.0, 1.0, 1.0]))
    assert (np.diff(raw) > 0).all() and (np.diff(values) >= 0).all() and values[0] == 0 and values[-1] == 1
