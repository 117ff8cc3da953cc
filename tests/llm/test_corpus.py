"""Each corpus operator on small rows, most of them odd, against a plain computation of what it promises.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablekit.llm import chat_format, fingerprints, language_model, mixing, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, url_filter
from tablekit.llm.components import components
from tablekit.llm.text_statistics import count_statistics
from tablekit.llm.words import Texts

SCHEMA = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnopqrstuvwxyzäé") for _ in range(draw.randint(2, 8))) for _ in range(n))


def odd_rows() -> list[tuple]:
    base = prose(1, 300)
    words = base.split(" ")
    edited = " ".join([*words[:150], "other", *words[151:]])
    passage = prose(2, 120)
    return [
        (1, base, "a", "x"), (2, base, "a", None), (3, edited, "b", "x"), (4, f"{prose(3, 90)} {passage} {prose(4, 60)}", "b", ""),
        (5, f"{passage} {prose(5, 80)}", None, "x"), (6, None, "a", "x"), (7, "", None, "x"), (8, " \n\t ", "c", "x"), (9, "one", "c", "x"),
        (None, prose(6, 200), "c", "x"), (9, "one", "c", "x"), (10, "word " * 5000, "a", "x"), (11, prose(7, 9000), "b", "x"),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (1, None), (3, 1), (4, 1), (5, 1), (10, 0), (11, 0), (99, 0)], "doc_id long, quality int")


def test_statistics_match_plain_counts():
    lines = ["a b\na b\n\n \na b", "x y z x y z q", "### | A1!", "", "ä ö"]
    got = count_statistics(Texts(pa.array([*lines, None])))
    assert got["n_words"].tolist() == [6, 7, 3, 0, 2, 0]
    assert got["n_dup_lines"].tolist() == [2, 0, 0, 0, 0, 0]
    assert got["n_repeat_words"].tolist() == [6, 6, 0, 0, 0, 0]
    assert got["word_chars"].tolist() == [6, 7, 7, 0, 2, 0]
    assert got["n_symbols"].tolist() == [0, 0, 4, 0, 0, 0]


def test_quality_score_and_rules_take_odd_rows(docs, labels):
    scored = quality_classifier.score_quality(docs, labels).collect()
    assert len(scored) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scored)
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} <= {1, 2, 3, 4, 5, 11, None}
    assert quality_rules.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_classifier_finds_a_planted_rule(spark):
    rows = [(k, k % 97 / 97, float(k % 7), int(k % 97 / 97 < 0.6)) for k in range(3000)]
    data = spark.createDataFrame(rows, "id long, signal double, noise double, label int")
    features = {"signal": F.col("signal"), "noise": F.col("noise")}
    model = quality_classifier.fit(data.where("id % 5 <> 0"), features)
    wrong = data.where("id % 5 = 0").where((model.probability(features) >= 0.5) != (F.col("label") == 1)).count()
    assert wrong < 12


def test_mix_meets_targets_and_reruns_agree(spark):
    draw = random.Random(3)
    rows = [(k, draw.choice(["a", "b", "c", None]), draw.choice([0, 1, 5, 40, 300, 2000])) for k in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, second = (sorted(mixing.mix(sizes).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == second and [r.doc_id for r in first] == list(range(3000))
    assert all(0 <= r.copies <= 2 for r in first)
    taken, target, words = Counter(), {}, {}
    for r in first:
        taken[r.source] += r.copies * r.size
        target[r.source], words[r.source] = r.target, r.source_size
    assert abs(sum(target.values()) - 1.5 * sum(r[2] for r in rows)) < 1e-3
    assert all(abs(taken[s] - t) <= words[s] / 1000 for s, t in target.items())  # the size of a small document


def test_mix_keeps_columns_of_documents(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert max(Counter(r.doc_id for r in mixed.collect() if r.doc_id not in (9,)).values()) <= 2
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "http://Sub.Example.ORG/es/1?x", "http://example.org/en/12", "https://a.org", "x://h.com/de/5#f", "http://b.net/de/7", "http://orgx/"]
    pages = spark.createDataFrame([*enumerate(urls), *((100 + k, f"http://h{k % 3}.com/{'de' if k % 2 else 'fr'}/{k}") for k in range(200))], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(got) == 208
    assert (got[0].host, got[0].path, got[0].rule) == ("", "", None) and got[1].host == ""
    assert (got[2].host, got[2].path, got[2].rule, got[2].verdict) == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert got[3].rule == "example.org/en/1" and got[4].rule is None and got[5].rule == "com/de/"
    assert (got[6].rule, got[6].verdict) == (None, "block")


def test_templates_reach_below_the_third_segment(spark):
    rules = (("a.com", "/2024/05/12/casino/", "block"), ("a.com", "/2024/05/12/news/", "allow"))
    urls = [f"http://{host}/{name}/{k}" for host, n in (("a.com/2024/05/12", 20), ("b.com/2023/01/02", 1)) for name in ("casino", "news") for k in range(n)]
    got = url_filter.filter_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), rules).where("rule IS NULL").collect()
    assert {r.path: r.verdict for r in got} == {"/2023/01/02/casino/0": "block", "/2023/01/02/news/0": "allow"}


def test_chat_round_trip_and_event_folding(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "a<\\|b<\\\\|", None, "", "%0A\n%", "<|im_end|>\n"]
    turns = [(k % 3, k, role, text) for k, (role, text) in enumerate((r, t) for t in texts for r in ("user", "assistant", "odd\n%<|", None))]
    back = {r.conv_id: r for r in chat_format.read_back(chat_format.render(chat_format.final_messages(chat_format.events_of_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))))).collect()}
    for conv in range(3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in back[conv].turns] == own
        assert back[conv].loss_text == "".join(t for r, t in own if r == "assistant")
    events = [(1, 1, 1, "message", "user", "hi"), (1, 2, 2, "message", "assistant", "He"), (1, 2, 3, "delta", None, "llo"), (1, 2, 4, "regenerate", None, None),
              (1, 2, 5, "delta", None, "Good "), (1, 2, 6, "delta", None, "day"), (1, 1, 7, "edit", None, "hello")]
    folded = chat_format.final_messages(spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string"))
    assert sorted(map(tuple, folded.collect())) == [(1, 1, "user", "hello"), (1, 2, "assistant", "Good day")]


def removed_by_brute_force(rows: list[tuple], length: int = repeated_passages.LENGTH) -> Counter:
    """doc_id, bytes and spans removed, and what is left, of each row."""
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter()
    for d in data:
        seen.update(d[k : k + length] for k in range(len(d) - length + 1))
    want = Counter()
    for row, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        want[row[0], int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), bytes(np.frombuffer(d, np.uint8)[~gone])] += 1
    return want


def removed(docs, length: int = repeated_passages.LENGTH) -> Counter:
    return Counter((r.row.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.without_repeats(docs, "doc_id", length=length).collect())


@pytest.mark.parametrize("length", [400, 256])
def test_repeats_match_brute_force(docs, length):
    assert removed(docs, length) == removed_by_brute_force(odd_rows(), length)


def test_removal_leaves_the_text_around_a_repeat(spark, docs):
    passage = "é" * 5 + prose(60, 100)
    rows = [(k, f"{prose(61 + k, 20)}|{passage}|{prose(71 + k, 20)}", "a", None) for k in range(3)] + [(3, "short", None, "x"), (4, None, "a", "x")]
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == {k: text and text.replace(f"|{passage}|", "") for k, text, _, _ in rows}
    assert repeated_passages.remove_repeats(docs).columns == docs.columns
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_a_line_in_all_documents_is_no_single_task(spark, monkeypatch):
    extend = repeated_passages._extend

    def bounded(table: pa.Table, length: int) -> pa.Table:
        assert len(table) <= 40
        return extend(table, length)

    monkeypatch.setattr(repeated_passages, "GROUP", 10)
    monkeypatch.setattr(repeated_passages, "_extend", bounded)
    line, licence = prose(40, 60), prose(41, 200)
    rows = [(100 + k, f"{prose(50 + k, 80)} {line} {prose(150 + k, k % 3 * 40)}", "a", "x") for k in range(60)]
    # Parts of a longer passage, from 300 bytes on, that begin and end anywhere.
    rows += [(200 + k, f"{prose(250 + k, 30)} {licence[k * 7 : 300 + k * 29]}{prose(350 + k, k % 4 * 30)}", "a", "x") for k in range(30)]
    rows += odd_rows()
    assert removed(spark.createDataFrame(rows, SCHEMA)) == removed_by_brute_force(rows)


def test_near_duplicates_and_components(spark, docs):
    got = {(r.doc_id, r.class_id) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8), (9, 9), (None, None), (10, 10), (11, 11)} == got
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8, 9, 10, 11]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0
    chain = spark.createDataFrame([(k, k + 1) for k in range(60) if k != 30] + [(7, 7), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in components(chain).collect()} == {(k, 0 if k <= 30 else 31) for k in range(61)}


def test_copies_with_a_line_repeated_are_near_duplicates(spark):
    rows = []
    for k in range(5):
        text = prose(20 + k, 300)
        rows += [(2 * k, text), (2 * k + 1, " ".join([text, *[" ".join(text.split(" ")[-20:])] * 40]))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: k - k % 2 for k in range(10)}


def test_language_model_base_score_and_gain(spark):
    # Made-up text in which every word fixes the next one.
    rows = [(k, " ".join(f"W{(k + j) % 50}" for j in range(200))) for k in range(60)] + [(60, None), (61, "never seen")]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == 62 and got[60].n_tokens == 1
    held = [r for r in got.values() if r.held_out and r.n_tokens > 3]
    assert held and all(r.score > r.base_score * 0.2 for r in held)


def test_fingerprints_of_equal_and_odd_texts(docs):
    terms = fingerprints.lexicon(docs)
    rows = {r.doc_id: r.mark for r in fingerprints.with_fingerprints(docs.select("doc_id", "text"), {"mark": "text"}, terms).collect()}
    assert rows[1] == rows[2] and rows[6] == rows[7] == rows[8] and rows[1] != rows[4]
    # Neither has a term of the lexicon.
    assert rows[10] != rows[9] != rows[6] and fingerprints.hash_lexicons(Texts(pa.array(["x y", "z", ""])), terms)[2] == rows[6]


def test_packing_is_gapless_and_ids_match_the_tokenizer(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("no tokenizer file")
    plain = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read(), 512).collect()
    own: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.start)):
        own.setdefault(p.doc_id, []).extend(np.frombuffer(bytes(p.ids), "<u4").tolist())
    assert own[1] == plain.encode(odd_rows()[0][1], add_special_tokens=False).ids + [1] and own[6] == [1]
    ends: dict = {}
    placed = packing.pack_documents(docs, path, 512).collect()
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 512 and len(ends) <= -(-sum(ends.values()) // 512) + 1


@pytest.mark.parametrize("find", [
    lambda docs: repeated_passages.without_repeats(docs, "doc_id"),
    near_duplicates.keep_one_of_each,
], ids=["repeats", "near duplicates"])
def test_finished_steps_leave_no_shuffle_files(spark, find):
    """Large corpora fill the disk if the files of every step stay until the end."""
    shared = " ".join(f"shared{k}" for k in range(100))
    docs = spark.createDataFrame([(k, f"own{k} {shared} last{k}") for k in range(20)], "doc_id long, text string")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    stored = lambda: {name for name in disk.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before = stored()
    find(docs)  # not yet run as a whole, but its steps are
    end = time.monotonic() + 20
    while (new := stored() - before) and time.monotonic() < end:  # Spark removes them in the background
        time.sleep(0.2)
    assert not new
