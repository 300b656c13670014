"""Change sessions against a brute-force scan, with gaps of exactly six hours, equal
capture times, replays and bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from marketlake.operators.cdc import order_change_sessions

H = 3600


def brute(rows, gap=6 * H):
    seen, by_key = set(), {}
    for key, ts, seq in rows:
        if seq not in seen:
            seen.add(seq)
            by_key.setdefault(key, []).append((ts, seq))
    out = set()
    for key, evs in by_key.items():
        evs.sort()
        start = last = evs[0][0]
        n = 0
        for ts, _ in evs:
            if ts - last > gap:
                out.add((key, start, last, n))
                start, n = ts, 0
            last, n = ts, n + 1
        out.add((key, start, last, n))
    return out


def test_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    base = 1_700_000_000 - (1_700_000_000 % (6 * H))  # a bucket edge
    rows, seq = [], 0
    for key in ("a", "b", "c"):
        t = base
        for _ in range(60):
            t += rnd.choice([0, 1, 5 * H, 6 * H, 6 * H + 1, 12 * H, 30, 7 * H])
            seq += 1
            rows.append((key, t, seq))
            if rnd.random() < 0.1:
                rows.append((key, t, seq))  # replayed copy
    df = spark.createDataFrame(
        [(k, dt.datetime.fromtimestamp(t, dt.timezone.utc), s) for k, t, s in rows],
        "order_id string, extracted_at timestamp, change_seq bigint")
    got = {(r.order_id, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()),
            int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.changes)
           for r in order_change_sessions(df).collect()}
    assert got == brute(rows)
