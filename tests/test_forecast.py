"""Hourly forecasts against a plain model, and their laws."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geotrend.operators.forecast import hourly_forecast
from geotrend.plans import hashtags


def model(rows):
    """Forecasts of (day, hour, key, n) rows, one number at a time."""
    use = defaultdict(int, {(d, h, k): n for d, h, k, n in rows})
    days = sorted({d for d, *_ in rows})
    out = {}
    for past, day in enumerate(days + [days[-1] + dt.timedelta(days=1)]):
        seen = [r for r in rows if r[0] < day]
        together = [sum(r[3] for r in seen if r[1] == h) for h in range(24)]
        by_key = defaultdict(lambda: [0] * 24)
        for _, h, k, n in seen:
            by_key[k][h] += n
        for key, own in by_key.items():
            total, shared = sum(own), [t / sum(together) for t in together]
            apart = sum((o / total - s) ** 2 for o, s in zip(own, shared))
            chance = sum(s * (1 - s) for s in shared) / total
            trust = 1 - chance / apart if apart > chance else 0
            for h in range(24):
                expected = total / past * (shared[h] + trust * (own[h] / total - shared[h]))
                out[day, h, key] = (expected, use[day, h, key] if day in days else None)
    return out


def found(df):
    return {(r["day"], r["hour"], r["key"]): (r["expected"], r["actual"]) for r in df.collect()}


def test_forecasts_match_the_model_and_beat_repeating_the_day_before(spark, folder):
    counts = hashtags._occ(spark, folder).groupBy(F.to_date("ts"), F.hour("ts"), "key").count().collect()
    want, got = model([tuple(r) for r in counts]), found(hashtags.hashtag_forecast(spark, folder))
    assert got.keys() == want.keys()
    assert all(got[k][0] == pytest.approx(want[k][0], abs=1e-9) and got[k][0] >= 0 and got[k][1] == want[k][1] for k in want)
    if folder.endswith("sf0.01"):
        use = {(r[0], r[1], r[2]): r[3] for r in counts}
        known = [(k, e, a) for k, (e, a) in got.items() if a is not None]
        repeated = sum((a - use.get((d - dt.timedelta(days=1), h, k), 0)) ** 2 for (d, h, k), _, a in known)
        assert sum((a - e) ** 2 for _, e, a in known) <= 0.65 * repeated


def test_later_days_do_not_change_earlier_forecasts(spark):
    day = lambda i: dt.date(2026, 3, i)
    rows = [(day(1), 3, "a", 40), (day(1), 20, "b", 1), (day(2), 3, "a", 50), (day(4), 9, "c", 2), (day(4), 3, "a", 7)]
    schema = "day date, hour int, key string, n long"
    whole = found(hourly_forecast(spark.createDataFrame(rows, schema)))
    early = found(hourly_forecast(spark.createDataFrame(rows[:3], schema)))
    assert {k[0] for k in whole} == {day(2), day(4), day(5)} and {k[0] for k in early} == {day(2), day(3)}
    assert all(whole[k] == v for k, v in early.items() if k[0] == day(2))
    assert all(a is None for (d, *_), (_, a) in whole.items() if d == day(5))
    assert found(hourly_forecast(spark.createDataFrame([], schema))) == {}
