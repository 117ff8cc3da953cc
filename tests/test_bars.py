"""Monthly bars don't depend on the order of arrival, on what is sent again, or on a stop in between."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tablekit.streaming import bars


def quotes(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    days = [date(2000, 1, 1) + timedelta(days=draw.randrange(100)) for _ in range(400)]
    rows = [(draw.choice("AB"), d.strftime("%b %d %Y"), draw.choice([None, 1.5, 2.25, -3.0, 7.0])) for d in days]
    return [*rows, *rows[:50], ("A", "soon", 1.0), ("A", None, 1.0)]


def plain_bars(rows: list[tuple]) -> dict:
    months = defaultdict(lambda: defaultdict(list))
    for symbol, text, price in rows:
        if text and text != "soon" and price is not None:
            day = next(d for d in (date(2000, 1, 1) + timedelta(days=k) for k in range(100)) if d.strftime("%b %d %Y") == text)
            months[symbol, day.replace(day=1)][day].append(price)
    prices = lambda days: [p for own in days.values() for p in own]
    return {key: (min(days[min(days)]), max(prices(days)), min(prices(days)), min(days[max(days)]), len(days)) for key, days in months.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_bars_after_any_order_of_arrival(spark, tmp_path, monkeypatch, seed):
    rows = quotes(7)
    source, target, checkpoint = (str(tmp_path / p) for p in ("in", "bars", "progress"))
    shuffled = random.Random(seed).sample(rows, len(rows))

    def arrive(part: list[tuple]) -> None:
        spark.createDataFrame(part, "symbol string, date string, price double").repartition(3).write.mode("append").option("header", True).csv(source)

    arrive(shuffled[:200])
    whole = bars.partial_bars
    calls = []

    def stops_once(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped on purpose")
        return whole(batch)

    monkeypatch.setattr(bars, "partial_bars", stops_once)
    with pytest.raises(Exception, match="stopped on purpose"):
        bars.update_bars(spark, source, target, checkpoint, max_files_per_batch=1)
    monkeypatch.setattr(bars, "partial_bars", whole)
    arrive(shuffled[200:])
    arrive(shuffled[:30])
    bars.update_bars(spark, source, target, checkpoint, max_files_per_batch=2)
    got = {(r.symbol, r.month): tuple(r)[2:] for r in bars.stored_bars(spark, target).collect()}
    assert got == plain_bars(rows)
