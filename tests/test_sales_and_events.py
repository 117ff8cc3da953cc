"""Sales reports with a stated error, replaced months, and fields of free-form JSON, on small made-up rows."""

from __future__ import annotations

import os
import random
from datetime import datetime

from tablekit.plans import events, sales


def test_quantiles_keep_their_rank_error(spark):
    draw = random.Random(3)
    rows = [(draw.choice([1, 2, 3, None]), datetime(2020, 1 + k % 2, 1 + k % 28), round(draw.lognormvariate(3, 1), 1)) for k in range(20_000)]
    rows += [(1, None, 1.0), (1, datetime(2020, 1, 1), None)]
    lines = spark.createDataFrame(rows, "l_partkey bigint, l_shipdate timestamp_ntz, l_extendedprice double")
    parts = spark.createDataFrame([(1, "A"), (2, None)], "p_partkey bigint, p_brand string")
    got = sales.brand_price_quantiles(lines, parts).collect()
    assert len(got) == 4
    for r in got:
        own = [p for k, d, p in rows if d and p is not None and d.month == r.month.month and (k == 1) == (r.brand == "A")]
        assert r.n_lines == len(own)
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert value in own and sum(p < value for p in own) <= (q + 0.01) * len(own) + 1 and sum(p <= value for p in own) >= (q - 0.01) * len(own) - 1


def test_customers_of_any_span(spark, tmp_path):
    draw = random.Random(4)
    rows = [(draw.choice([None, *range(3000)]), datetime(2020 + m // 12, m % 12 + 1, 5)) for m in (0, 1, 3, 13) for _ in range(2000)] + [(1, None)]
    folder = str(tmp_path / "summaries")
    sales.store_customer_summaries(spark.createDataFrame(rows, "o_custkey bigint, o_orderdate timestamp_ntz"), folder)
    got = sales.customers_in_spans(spark.read.parquet(folder)).collect()
    assert len(got) == 10
    for r in got:
        exact = len({c for c, d in rows if c is not None and d and r.first_month <= d.date().replace(day=1) <= r.last_month})
        assert abs(r.customers - exact) <= 0.1 * exact


def test_only_delivered_months_are_written(spark, tmp_path):
    folder = str(tmp_path / "orders")
    schema = "o_orderkey bigint, o_orderdate timestamp_ntz, o_orderstatus string"
    first = [(k, datetime(2020, 1 + k % 3, 2, 3) if k % 7 else None, "O") for k in range(60)]
    sales.replace_months(spark.createDataFrame(first, schema), folder)
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}
    before = files()
    delivery = [(k, d, "F") for k, d, _ in first if d and d.month == 2 and k % 2] + [(100, None, None)]
    for _ in range(2):
        sales.replace_months(spark.createDataFrame(delivery, schema), folder)
        sales.replace_months(spark.createDataFrame([], schema), folder)
        kept = [r for r in first if r[1] and r[1].month != 2]
        assert sorted(map(tuple, sales.stored_orders(spark, folder).collect())) == sorted(kept + delivery)
    untouched = {f: t for f, t in before.items() if "2020-01" in f or "2020-03" in f}
    assert untouched and untouched.items() <= files().items()


def test_every_kind_of_property(spark):
    # Made-up property texts, some of them broken on purpose.
    cases = {
        "numbers": ['{"k": 1}', '{"k": -2.5, "a": [1]}', '{"a": 1, "a": 2, "k": 3}'], "others": ['{"k": "1"}', '{"k": true}', '{"k": {"k": 1}}', '{"k": []}'],
        "nulls": ['{"k": null}'], "missing": ["{}", '{"K": 1}', '{"a": {"k": 1}}'], "unreadable": [None, "", "[1]", "{'k': 1}", '{"k": 1', '{"k": 1} x', "3"],
    }
    rows = [(kind, text) for kind, texts in cases.items() for text in texts] + [(None, '{"k": 4}')]
    got = {r.event_type: r for r in events.property_report(spark.createDataFrame(rows, "event_type string, props string")).collect()}
    for kind, texts in cases.items():
        assert {c: got[kind][c] for c in cases} == {c: len(texts) if c == kind else 0 for c in cases}, kind
    assert got["numbers"].average == 0.5 and got[None].average == 4 and got["others"].average is None
