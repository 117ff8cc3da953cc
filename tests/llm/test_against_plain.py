"""Corpus operators against plain computations of the same results. All texts, turns and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablekit.llm import chat_format, fingerprints, language_model, mixing, near_duplicates, quality_classifier, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_base_scores_of_the_language_model(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["The", "the", "a", "É", "cat\n", "x"]) for _ in range(draw.randrange(40))) for _ in range(80)] + [None, "unseen words"]
    rows = [*enumerate(texts), (3, texts[3])]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = lambda text: [*WORD.findall((text or "").translate(lower)), None]
    held = lambda k: zlib.crc32(str(k).encode()) % 5 == 1
    counts = Counter(t for k, text in rows if not held(k) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = Counter()
    for k, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        want[k, held(k), len(own), sum(counts[t] > 0 for t in own), n, round(base, 6)] += 1
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want


def test_counts_added_up_over_several_levels(spark):
    draw = random.Random(4)
    rows = [(k % 11, k, k % 5 > 0, " ".join(draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(draw.randrange(30)))) for k in range(60)]
    units = spark.createDataFrame(rows, "unit long, doc_id long, trained boolean, text string")
    one_level, *sizes = language_model.unit_counts(units, 11)
    by_unit = lambda answers: {r.unit: language_model.in_order(pa.table({"part": r.part, "total": r.total})).tolist() for r in answers.groupBy("unit").agg(F.collect_list("part").alias("part"), F.collect_list("total").alias("total")).collect()}
    want = by_unit(one_level)
    assert len(want) == 11 and sizes[1] == sum(len(text.split()) + 1 for _, _, trained, text in rows if trained)
    for fan in (2, 4):
        answers, *found = language_model.unit_counts(units, 11, fan)
        assert found == sizes and by_unit(answers) == want


def test_pieces_of_counts_grow_with_the_text():
    # Every level hands on at most as many pieces per unit as it has ranges.
    pieces = lambda n: n * math.prod(language_model.levels_for(n, language_model.FAN))
    assert all(language_model.levels_for(n, f)[1] <= f for n in (1, 2, 255, 257, 70_000, 20_000_000) for f in (2, 3, 256))
    assert pieces(20_000_000) <= 20_000_000 * 4 * language_model.FAN


def test_digests_of_chats(spark):
    turns = [(c, k, role, text) for c in range(3) for k, (role, text) in enumerate([("user", "a<|im_end|>\n"), ("assistant", "é\\<|"), (None, None), ("assistant", "b" * c)])]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for c in range(3):
        own = [(r or "", t or "") for k, _, r, t in turns if k == c]
        loss = "".join(t for r, t in own if r == "assistant")
        want[c] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss))
    got = chat_format.format_digest(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == want


def test_near_duplicate_classes_match_all_pairs(spark):
    draw = random.Random(9)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
        for edits in (0, 1, 2, 8, 30):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(200)] = "edited"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))

    def find(k: int) -> int:
        return k if root[k] == k else find(root[k])

    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: find(k) for k in range(len(texts))}


def test_url_verdicts_do_not_depend_on_which_nodes_are_sent_to_all_tasks(spark, monkeypatch):
    draw = random.Random(12)
    urls = [f"http://{draw.choice('abc')}.{draw.choice(['com', 'net'])}/{draw.choice(['de', 'fr', 'news'])}/{draw.choice('xyz')}/{k}" for k in range(400)]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    want = sorted(map(tuple, url_filter.filter_urls(pages).collect()), key=str)
    for n in (1, 5):
        monkeypatch.setattr(url_filter, "TOP_NODES", n)
        assert sorted(map(tuple, url_filter.filter_urls(pages).collect()), key=str) == want


def test_url_parts_and_rules(spark):
    draw = random.Random(6)
    hosts = ["Example.org", "a.EXAMPLE.org", "badexample.org", "org", "x.com", "com", "net", ""]
    urls = [f"{draw.choice(['http', ''])}://{draw.choice(hosts)}{draw.choice(['', '/', '/es/', '/es', '/en/12', '/fr/a/b', '/de/'])}{draw.choice(['', '?q=/es/', '#x', '://y'])}" for _ in range(300)]
    urls += [None, "", "example.org/es/", "http:/example.org/es/"]
    want = {}
    for k, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[k] = (host, path, *(max(fits)[1:] if fits else (None, None)))
    got = url_filter.filter_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got} == want
    assert {r.verdict for r in got} <= {"allow", "block"}


def test_targets_of_sources(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "d": 400, None: 7, "e": 0}
    rows = spark.createDataFrame([(1, s, n) for s, n in sizes.items()], "doc_id long, source string, size long")
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, stopped = 1.5 * sum(sizes.values()), {}
    while True:
        unit = (left - sum(stopped.values())) / sum(weight[s] for s in names if s not in stopped)
        above = {s: 2.0 * sizes[s] for s in names if s not in stopped and unit * weight[s] > 2 * sizes[s]}
        if not above:
            break
        stopped |= above
    want = {s: stopped.get(s, unit * weight[s]) for s in names}
    assert {r.source: pytest.approx(r.target) for r in mixing.source_targets(rows).collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.score_quality(docs, labels).count() == 0
    assert language_model.score_documents(docs).count() == 0
    assert fingerprints.with_fingerprints(docs, {"mark": "text"}, fingerprints.lexicon(docs)).count() == 0
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert chat_format.format_digest(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
