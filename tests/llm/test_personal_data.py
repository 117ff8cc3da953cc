"""Personal data in texts, against plain regular expressions. All addresses, numbers and tokens here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a@b.c@d.e", "a@b.c.@d.e", "x.@y.z ..@a-.-", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.0.0.1 1.2.3", "+1 (017) 555-7713", "4111 1111 1111 1111", "4111-1111-1111-1111-", "é 4111111111111111 4111111111111112",
    "1" * 5000, "+123 456", "+1234567890123456", "😀 a@b.c 😀 1.1.1.1\n2.2.2.2", "+1 234 567 8901 (", "+1+2 345 678 9012 3", "a@b.c " * 700, "", " ", None, "plain words",
]


def checksum_ok(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and checksum_ok(digits), "phone": lambda: 10 <= len(digits) <= 15,
            }[kind]()
            if ok:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


@pytest.fixture(scope="module")
def judge(spark):
    return personal_data.train(spark)


def test_checked_kinds_match_plain_patterns(spark, judge):
    rows = [*enumerate(TEXTS), (3, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("x"))
    found = personal_data.with_spans(docs, "doc_id", "spans", judge=judge)
    got = found.select("row.doc_id", personal_data.named(F.filter("spans", lambda s: s["checked"]))).collect()
    assert sorted(map(tuple, got)) == sorted((k, plain_spans(t or "")) for k, t in rows)


def test_judge_tells_unseen_examples_apart(spark, judge):
    texts = [
        ("call (020) 555-0199 now", 1), ('api_token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"', 1), ("someone (at) example [dot] com", 1),
        ("order 402911358822", 0), ("on 2021-04-17", 0), ("commit 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c", 0), ("of 7086638319846192 the", 0),
    ]
    found = personal_data.with_spans(spark.createDataFrame(texts, "text string, label int"), "label", judge=judge)
    assert [(r.label, r.n > 0) for r in found.select("row.label", F.size("spans").alias("n")).collect()] == [(label, label == 1) for _, label in texts]


def test_redaction_leaves_the_rest_as_it_was(spark, judge):
    docs = spark.createDataFrame([("é a@b.c und 1.2.3.4, +1 234 567 8901 😀", "s"), (None, "s"), ("plain", None)], "text string, source string")
    assert [tuple(r) for r in personal_data.redact(docs, judge).collect()] == [("é [email] und [ip], [phone] 😀", "s"), (None, "s"), ("plain", None)]
    assert personal_data.redact(docs.limit(0), judge).count() == 0
