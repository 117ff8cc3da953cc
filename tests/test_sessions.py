"""Sessions from a stream equal a plain pass over each user's events, whatever the order of arrival. All events are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from tablekit.streaming import sessions


def plain_sessions(rows: list[tuple]) -> set[tuple]:
    users = defaultdict(list)
    for event, ts, user, kind in rows:
        if user is not None and ts is not None:
            users[user].append((ts, event, kind))
    out = set()
    for user, own in users.items():
        own.sort(key=lambda e: e[0])
        parts = [[own[0]]]
        for e in own[1:]:
            if e[0] - parts[-1][-1][0] > timedelta(hours=2):
                parts.append([])
            parts[-1].append(e)
        out |= {(user, p[0][0], p[-1][0], len({e[1] for e in p}), len({e[1] for e in p if e[2] == "purchase"})) for p in parts}
    return out


def test_sessions_after_any_order_of_arrival(spark, tmp_path):
    draw = random.Random(8)
    start = datetime(2024, 1, 1)
    rows = [(k, start + timedelta(minutes=30 * draw.randrange(600)), draw.choice([1, 1, 1, 2, 3, None]), draw.choice(["view", "purchase", None])) for k in range(400)]
    rows += [(500, start, 4, "purchase"), (501, start + timedelta(hours=2), 4, "view"), (502, start + timedelta(hours=4, seconds=1), 4, "view"), (503, None, 4, "view")]
    rows += [(600 + k, start + timedelta(minutes=100 * k), 5, "view") for k in range(60)]  # one session over four days
    source, target, progress = (str(tmp_path / p) for p in ("in", "events", "progress"))
    shuffled = draw.sample(rows, len(rows))
    for part in (shuffled[:250], shuffled[250:] + shuffled[:40]):
        spark.createDataFrame(part, sessions.EVENTS).repartition(4).write.mode("append").parquet(source)
        sessions.store_events(spark, source, target, progress, max_files_per_batch=3)
    assert set(map(tuple, sessions.stored_sessions(spark, target).collect())) == plain_sessions(rows)
