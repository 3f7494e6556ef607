"""Serving tables merged over several batches, with repeats and crashes (all messages are made up)."""

import datetime as dt
import json

import pytest

from compare import spark_rows
from geotrend.operators import ledger, messages, store
from geotrend.schemas import RESULT_MESSAGE, TOPIC_MESSAGE

HOUR = {"start": "2019-07-03 10:00:00", "end": "2019-07-03 10:05:00"}
DAY = {"start": "2019-07-03 00:00:00", "end": "2019-07-04 00:00:00"}


def _batch(spark, *rows):
    return spark.createDataFrame(
        [(str(n), n, dt.datetime(2019, 7, 3, 12, n), text.encode() if isinstance(text, str) else
          json.dumps({"category": text[0], "output": text[1]}).encode()) for n, text in rows], RESULT_MESSAGE)


def _batches(spark):
    score = lambda tag, n: {"key": "spark", "tag": tag, "score": n}
    return [
        _batch(spark, (1, "{broken")),
        _batch(spark, (2, ("GLOBAL_EVENTS", {"snapshot": 20, "window": HOUR})), (3, ("GLOBAL_EVENTS", {"snapshot": 7}))),
        _batch(spark, (4, ("DAILY_HASHTAGS", {"events": 3, "window": DAY, "collection": [score("Spark", 3)]})),
               (2, ("GLOBAL_EVENTS", {"snapshot": 20, "window": HOUR}))),
        _batch(spark, (5, ("DAILY_HASHTAGS", {"events": 4, "window": DAY, "collection": [score("spark", 4)]})),
               (6, ("GLOBAL_EVENTS", {"snapshot": 5, "window": HOUR})),
               (7, ("TRENDING_HASHTAGS", {"window": HOUR, "collection": [score("Spark", 9)]}))),
    ]


WANT = [("daily", "day_20190704000000", None, None, None, 7), ("daily_hashtags", "day_20190704000000", None, "spark", "spark", 4),
        ("events", None, None, None, None, 7), ("events", "snap_20190703100500", None, None, None, 25),
        ("trends", "current", 1, "spark", "Spark", 9)]


def _rows(spark, out):
    return sorted((tuple(r) for r in store.all_tables(spark, out).collect()), key=str)


def test_batches_merge_and_repeats_change_nothing(spark, tmp_path):
    out = str(tmp_path)
    for version, batch in enumerate(_batches(spark)):
        store.merge(batch, out, version)
        _rows(spark, out)  # readable after every batch, whatever tables it filled
        store.merge(batch, out, version)
    assert _rows(spark, out) == sorted(WANT, key=str)
    store.merge(_batches(spark)[3], out)  # redelivered as a batch of its own
    assert _rows(spark, out) == sorted(WANT, key=str)


@pytest.mark.parametrize("writes", [2, 6])
def test_crash_between_writes_leaves_tables_as_they_were(spark, tmp_path, monkeypatch, writes):
    out, batches, real = str(tmp_path), _batches(spark), ledger.Ledger.write
    for version, batch in enumerate(batches[:3]):
        store.merge(batch, out, version)
    before, left = _rows(spark, out), [writes]

    def failing(*args):
        left[0] -= 1
        if left[0] < 0:
            raise OSError("made-up crash")
        real(*args)

    monkeypatch.setattr(ledger.Ledger, "write", failing)
    monkeypatch.setattr(ledger.Ledger, "commit", failing)
    with pytest.raises(OSError):
        store.merge(batches[3], out, 3)
    assert _rows(spark, out) == before
    monkeypatch.undo()
    store.merge(batches[3], out, 3)
    assert _rows(spark, out) == sorted(WANT, key=str)


def test_decoding_keeps_good_hashtags_and_rejects_strictly(spark):
    texts = ['{"id": 5, "timestamp": 1.5e15, "hashtags": [{"tag": "Spark", "key": "spark"}, "bad", {"tag": 3, "key": "k"}], '
             '"coordinates": [1, 2.5, "high"]}', '{"id": "1"} junk', "{'id': '1'}", '{"id": "1"},{}', "[1]"]
    rows = [(str(i), dt.datetime(2019, 7, 3), t.encode(), None) for i, t in enumerate(texts)]
    posts = messages.assign_event_time(messages.read_posts(spark.createDataFrame(rows, TOPIC_MESSAGE))).orderBy("message_id")
    good, *bad = posts.collect()
    assert (good["id"], good["ts"], good["reject_reason"]) == (None, None, None)
    assert good["hashtags"] == [("Spark", "spark"), None, (None, "k")] and good["coordinates"] == [1.0, 2.5, None]
    assert [r["reject_reason"] for r in bad] == ["bad_json"] * 4


def test_output_of_any_type_is_routed(spark):
    batch = _batch(spark, (1, ("GLOBAL_EVENTS", "text")), (2, ("GLOBAL_EVENTS", None)))
    assert spark_rows(messages.route_results(batch).select("message_id", "route")) == spark_rows(
        spark.createDataFrame([("1", "GLOBAL_EVENTS"), ("2", "reject")], "message_id string, route string"))


def test_many_versions_are_merged_and_a_day_may_be_missing(spark, tmp_path):
    for n in range(1, 22):
        batch = _batch(spark, (n, ("GLOBAL_EVENTS", {"snapshot": n, "window": HOUR})), (30 + n, ("GLOBAL_EVENTS", {"snapshot": 1, "window": {"end": "soon"}})))
        store.merge(batch, str(tmp_path), categories=["GLOBAL_EVENTS"])
    got = {(r["doc_id"], r["events"]) for r in store.activity(spark, str(tmp_path)).collect()}
    assert got == {("snap_20190703100500", sum(range(1, 22))), ("snap_soon", 21)}
    tables = ledger.Ledger(spark, str(tmp_path), store.TABLES)
    assert all(len(runs) <= ledger.MERGED_AFTER for runs in tables._live("events", None).values())


def test_mistyped_times_are_missing_and_only_whole_objects_have_fields(spark):
    """Payloads are deliberately malformed, made up for the test."""
    texts = ['{"timestamp": "NaN", "venue": 1}', '{"timestamp": "5", "venue": null}', '{"timestamp": 5}', '{"venue": 1} junk', "{'venue': 1}"]
    table = spark.createDataFrame([(str(i), dt.datetime(2019, 7, 3), t.encode(), None) for i, t in enumerate(texts)], TOPIC_MESSAGE)
    assert [r["timestamp"] for r in messages.read_posts(table).orderBy("message_id").collect()] == [None, None, 5.0, None, None]
    assert {(r["message_id"], r["venue_is_null"]) for r in messages.has_field(table).collect()} == {("0", False), ("1", True)}
