"""Results published while windows are open, their audit, and the chain of stored topics.

Occurrences and messages in the small tests are made up.
"""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, spark_rows
from geotrend.operators import lateness, ledger, messages, statuses as st
from geotrend.plans import chain, outbox
from geotrend.plans.common import table
from geotrend.streaming import jobs
from test_streams import _bounds, _check_bounds

MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2026, 3, 1, 10, 0)


def _occ(spark, *rows):
    return spark.createDataFrame([(START + minute * MINUTE, tag.lower(), tag) for minute, tag in rows], "ts timestamp, key string, tag string")


def _state(spark, out):
    """What the output topic says in the end, and each result by itself."""
    rows = sorted(outbox.published_results(spark, out).collect(), key=lambda r: r["seq"])
    assert len({r["seq"] for r in rows}) == len(rows)
    return [(r["category"], r["window_start"], r["snapshot"], r["events"], tuple(map(tuple, r["collection"] or ()))) for r in rows]


def test_results_follow_the_counts_and_crashes_change_nothing(spark, tmp_path, monkeypatch):
    batches = [_occ(spark, (0, "Abc"), (1, "Abc"), (7, "xyz")), _occ(spark, (2, "Abc"), (31, "new")), _occ(spark)]
    day, ten = "2026-03-01 00:00:00", "2026-03-01 10:00:00"
    first = [("GLOBAL_EVENTS", ten, 2, None, ()), ("GLOBAL_EVENTS", "2026-03-01 10:05:00", 1, None, ()),
             ("TRENDING_HASHTAGS", ten, None, None, (("abc", "Abc", 2), ("xyz", "xyz", 1))),
             ("DAILY_HASHTAGS", day, None, 3, (("abc", "Abc", 2), ("xyz", "xyz", 1)))]
    second = [("GLOBAL_EVENTS", ten, 1, None, ()), ("TRENDING_HASHTAGS", ten, None, None, (("abc", "Abc", 3), ("xyz", "xyz", 1))),
              ("GLOBAL_EVENTS", "2026-03-01 10:30:00", 1, None, ()), ("TRENDING_HASHTAGS", "2026-03-01 10:30:00", None, None, (("new", "new", 1),)),
              ("DAILY_HASHTAGS", day, None, 4, (("abc", "Abc", 3), ("new", "new", 1)))]
    out = str(tmp_path)
    outbox.publish(batches[0], out, 0)
    assert _state(spark, out) == first
    outbox.publish(batches[0], out, 0)
    assert _state(spark, out) == first

    def crash(*_):
        raise OSError("made-up crash")

    monkeypatch.setattr(ledger.Ledger, "commit", crash)
    with pytest.raises(OSError):
        outbox.publish(batches[1], out, 1)
    monkeypatch.undo()
    assert _state(spark, out) == first
    for version in (1, 2):
        outbox.publish(batches[version], out, version)
    assert _state(spark, out) == first + second
    end = outbox.published_results(spark, out).where("category = 'GLOBAL_EVENTS'").orderBy("seq").first()
    assert end["timestamp"] == dt.datetime(2026, 3, 1, 10, 5, tzinfo=dt.timezone.utc).timestamp() - 0.001


def test_streamed_results_lie_within_lateness_bounds(spark, data_root):
    sample = str(Path(data_root) / "sf0.01")
    rows = sorted(jobs.results_topic_stream(spark, sample).collect(), key=lambda r: r["seq"])
    con, time = duck(sample), dt.datetime.fromisoformat
    activity, daily, last = Counter(), {}, {}
    for r in rows:
        if r["category"] == "GLOBAL_EVENTS":
            assert r["snapshot"] > 0
            activity[time(r["window_start"]), 1] += r["snapshot"]
            continue
        for e in r["collection"]:
            name = (r["category"], r["window_start"], e["key"], e["tag"])
            assert e["score"] >= last.get(name, 0)
            last[name] = e["score"]
            if r["category"] == "DAILY_HASHTAGS":
                daily[time(r["window_start"]), e["key"], e["tag"]] = e["score"]
        assert r["events"] in (None, sum(e["score"] for e in r["collection"])) and len(r["collection"]) <= 50
    _check_bounds(activity, _bounds(con, "5 MINUTE", "1", "occ_low"), _bounds(con, "5 MINUTE", "1", "occ_high"))
    _check_bounds(daily, _bounds(con, "1 DAY", '"key", tag', "occ_low"), _bounds(con, "1 DAY", '"key", tag', "occ_high"))


def _expected(statuses):
    """The serving tables of all occurrences, by a plain model."""
    occ = [(r["ts"], r["key"], r["tag"]) for r in st.explode_hashtags(st.post_rows(statuses, box=st.WORLD)).collect()]
    floor = lambda t, minutes: t - dt.timedelta(minutes=(t.hour * 60 + t.minute) % minutes, seconds=t.second)
    name = lambda prefix, end: f"{prefix}_{end:%Y%m%d%H%M%S}"
    rows = Counter()
    for t, _, _ in occ:
        rows["events", name("snap", floor(t, 5) + 5 * MINUTE), None, None, None] += 1
        rows["daily", name("day", floor(t, 1440) + 1440 * MINUTE), None, None, None] += 1
    days, halves = {}, {}
    for t, key, tag in occ:
        days.setdefault(floor(t, 1440), Counter())[key, tag] += 1
        halves.setdefault(floor(t, 30), Counter())[key, tag] += 1
    for day, scores in days.items():
        best = {}
        for i, ((key, tag), n) in enumerate(sorted(scores.items())):
            best[key] = max(best.get(key, (-1,)), (i // 50, n, [-ord(c) for c in tag] + [1], tag))
        for key, (_, n, _, tag) in best.items():
            rows["daily_hashtags", name("day", day + 1440 * MINUTE), None, key, tag] = n
    top = sorted(halves[max(halves)].items(), key=lambda x: (-x[1], x[0]))[:5]
    return rows | Counter({("trends", "current", i + 1, key, tag): n for i, ((key, tag), n) in enumerate(top)})


def test_chain_fills_the_serving_tables_once(spark, folder, tmp_path, monkeypatch):
    statuses, out = table(spark, folder, "statuses"), str(tmp_path)
    chain.run(statuses, out)
    got = Counter({tuple(r)[:5]: r["value"] for r in chain.served(spark, out).collect()})
    assert got == _expected(statuses)
    chain.run(statuses, out)
    assert Counter({tuple(r)[:5]: r["value"] for r in chain.served(spark, out).collect()}) == got


def test_chain_resumes_and_adds_later_statuses(spark, data_root, tmp_path, monkeypatch):
    odd = Path(data_root) / "odd"
    statuses, out = table(spark, str(odd if odd.exists() else odd.parents[1] / "odd"), "statuses"), str(tmp_path)
    early = statuses.where("id % 3 != 0")
    with monkeypatch.context() as patched:
        patched.setattr(outbox, "publish", lambda *_: 1 / 0)  # a crash between two stages
        with pytest.raises(ZeroDivisionError):
            chain.run(early, out)
    chain.run(statuses, out)
    keep = lambda rows: {k: v for k, v in rows.items() if k[0] != "daily_hashtags"}
    assert keep({tuple(r)[:5]: r["value"] for r in chain.served(spark, out).collect()}) == keep(_expected(statuses))


def test_replayed_arrival_days_change_no_count(spark, tmp_path):
    day = dt.date(2026, 3, 1)
    step = lambda i, *rows: lateness.restate(spark, spark.createDataFrame([(day, "k", t, n) for t, n in rows], "day date, key string, tag string, n long"),
                                             day + dt.timedelta(i), [day], str(tmp_path))
    read = lambda name: spark_rows(ledger.Ledger(spark, str(tmp_path), lateness.RESTATED).current(name).drop("part"))
    step(0, ("a", 5)), step(1, ("a", 1), ("b", 2))
    before = read("counts"), read("restatements")
    assert sorted(r[-2:] for r in before[1]) == [(0, 2), (5, 6)]
    step(0, ("a", 5)), step(1, ("a", 1), ("b", 2))
    assert (read("counts"), read("restatements")) == before
