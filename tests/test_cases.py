"""Hand-written cases for edge behaviour, on small rows built here (all made up)."""

import datetime as dt
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from geotrend.functions.keys import hashtag_key, hashtag_keys
from geotrend.operators import counts, messages, panes, statuses, store, topk
from geotrend.schemas import RESULT_MESSAGE, STATUS


def _status(i, created, tags, coords, ingested=dt.datetime(2026, 3, 1, 10, 20), text="t"):
    ents = None if tags is None else {"hashtags": [{"text": t, "indices": [0, 1]} for t in tags]}
    pt = None if coords is None else {"type": "Point", "coordinates": coords}
    return (i, created, 1, "u", "en", text, ents, pt, ingested)


def test_keys_fold_accents_ligatures_and_scripts(spark):
    tags = ["Spark", "Café", "東京", "ai", "InternationalWomensDay", "Straße", "___", "ﬁnance",
            "ＡＢＣ", "Łódź", "ﬁ" * 17, None]
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    got = [r[0] for r in df.select(hashtag_key(F.col("tag"))).collect()]
    assert got == ["spark", "cafe", "", "ai", "internationalwom", "strae", "___", "finance",
                   "abc", "odz", "fi" * 16, None]
    arr = spark.createDataFrame([(["Café", "ai", None],), (["plain", "ASCII"],), (None,)], "t array<string>")
    got = [r[0] for r in arr.select(hashtag_keys(F.col("t"))).collect()]
    assert got == [["cafe", "ai", None], ["plain", "ascii"], None]


def test_clean_keeps_order_repeats_and_tagless_posts(spark):
    rows = [
        _status(1, "Wed Jul 03 10:15:00 +0000 2019", ["Café", "ai", "Café"], [2.35, 48.85]),
        _status(2, "Wed Jul 03 10:16:00 +0000 2019", ["ai"], [1.0, 2.0]),
        _status(3, "2019-07-03T10:15:00Z", ["Spark"], [1.0, 2.0]),
        _status(4, "Wed Jul 03 10:17:00 +0000 2019", None, [1.0, 2.0]),
        _status(5, "Wed Jul 03 10:17:00 +0000 2019", ["Spark"], None),
        _status(6, "Wed Jul 03 10:18:00 +0000 2019", ["Spark"], [190.0, 2.0]),
    ]
    df = spark.createDataFrame(rows, STATUS)
    posts = {r["id"]: r for r in statuses.clean_posts(df).collect()}
    assert set(posts) == {"1", "2", "4", "6"}
    assert posts["1"]["timestamp"] == 1562148900.0
    assert [(h["tag"], h["key"]) for h in posts["1"]["hashtags"]] == [("Café", "cafe"), ("Café", "cafe")]
    assert posts["2"]["hashtags"] == [] and posts["4"]["hashtags"] == []
    occ = statuses.occurrences(df).collect()
    assert sorted((o["id"], o["pos"]) for o in occ) == [("1", 0), ("1", 1)]


def test_repeated_status_keeps_first_arrival(spark):
    early, late = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 11)
    rows = [_status(7, "Sun Mar 01 09:00:00 +0000 2026", ["late"], [1.0, 1.0], late, "b"),
            _status(7, "Sun Mar 01 09:00:00 +0000 2026", ["early"], [1.0, 1.0], early, "z"),
            _status(7, "Sun Mar 01 09:00:00 +0000 2026", ["tie"], [1.0, 1.0], early, "a")]
    df = spark.createDataFrame(rows, STATUS)
    [post] = statuses.clean_posts(df).collect()
    assert [h["tag"] for h in post["hashtags"]] == ["tie"]


def test_counts_split_spellings_and_keep_dollar(spark):
    t = dt.datetime(2019, 7, 3, 10, 15)
    occ = spark.createDataFrame([("1", t, 0, "spark", "Spark"), ("1", t, 1, "spark", "Spark"),
                                 ("1", t, 2, "spark", "spark"), ("1", t, 3, "a$b", "a$b")],
                                "id string, ts timestamp, pos int, key string, tag string")
    got = {(r["key"], r["tag"]): r["score"] for r in counts.hashtag_counts(occ).collect()}
    assert got == {("spark", "Spark"): 2, ("spark", "spark"): 1, ("a$b", "a$b"): 1}


def test_activity_windows_are_half_open(spark):
    ts = [dt.datetime(2019, 7, 3, 10, 4, 59), dt.datetime(2019, 7, 3, 10, 5), dt.datetime(2019, 7, 3, 10, 15)]
    occ = spark.createDataFrame([("1", t, 0, "k", "k") for t in ts], "id string, ts timestamp, pos int, key string, tag string")
    got = sorted((r["window_start"].time().isoformat(), r["events"]) for r in counts.activity_counts(occ).collect())
    assert got == [("10:00:00", 1), ("10:05:00", 1), ("10:15:00", 1)]


def test_batches_of_fifty(spark):
    day = dt.datetime(2019, 7, 3)
    scores = spark.createDataFrame([(day, f"k{i:03d}", f"t{i:03d}", 1) for i in range(120)],
                                   "window_start timestamp, key string, tag string, score bigint")
    got = sorted((r["batch"], r["events"], len(r["collection"])) for r in
                 panes.pack_batches(scores, ["window_start"], ["key", "tag"], 50).collect())
    assert got == [(0, 50, 50), (1, 50, 50), (2, 20, 20)]


def test_ties_rank_by_key_then_tag(spark):
    df = spark.createDataFrame([("w", k, k, 3) for k in "fedcba"], "w string, key string, tag string, score bigint")
    got = [(r["rank"], r["key"]) for r in topk.top_n_per_group(df, ["w"], 5).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    assert topk.top_n(df.limit(0), 5).count() == 0


def test_latest_update_wins_even_when_lower(spark):
    ups = spark.createDataFrame([(1, "a", 2), (2, "b", 3), (3, "a", 4), (4, "c", 1)], "seq long, key string, score long")
    got = topk.top_n_distinct(ups, ["key"], [F.col("seq").desc()], 3, ties=("key",)).orderBy("rank").collect()
    assert [(r["key"], r["score"]) for r in got] == [("a", 4), ("b", 3), ("c", 1)]
    ups2 = spark.createDataFrame([(1, "a", 4), (2, "a", 2)], "seq long, key string, score long")
    [r] = topk.top_n_distinct(ups2, ["key"], [F.col("seq").desc()], 3, ties=("key",)).collect()
    assert r["score"] == 2


def test_panes_accumulate_and_discard(spark):
    c = spark.createDataFrame([("k", 25)], "key string, score long")
    assert [r["score"] for r in panes.accumulating_panes(c, 10, True).orderBy("pane_index").collect()] == [10, 20, 25]
    assert [r["score"] for r in panes.accumulating_panes(c, 10, False).orderBy("pane_index").collect()] == [10, 20]
    a = spark.createDataFrame([("w", 45)], "w string, events long")
    assert [r["snapshot"] for r in panes.discarding_panes(a, 20, True).orderBy("pane_index").collect()] == [20, 20, 5]
    few = spark.createDataFrame([("k", 5)], "key string, score long")
    assert panes.accumulating_panes(few, 10, False).count() == 0


def _result(spark, rows):
    return spark.createDataFrame(
        [(m, s, dt.datetime(2019, 7, 3, 12, s), d.encode("utf-8") if d is not None else None) for m, s, d in rows],
        RESULT_MESSAGE)


def test_routes_and_rejects(spark):
    df = _result(spark, [("1", 1, '{"output": {}}'), ("2", 2, '{"category": "GLOBAL_EVENTS"}'),
                         ("3", 3, '{"category": "OTHER", "output": {}}'), ("4", 4, '{"category": "GLOBAL_EVENTS", "output": {'),
                         ("5", 5, '{"category": "global_events", "output": {}}')])
    got = {r["message_id"]: (r["route"], r["reject_reason"]) for r in messages.route_results(df).collect()}
    assert got == {"1": ("reject", "bad_format"), "2": ("reject", "bad_format"), "3": ("reject", "unknown_category"),
                   "4": ("reject", "bad_format"), "5": ("reject", "unknown_category")}


def test_serving_folds_are_idempotent_and_latest_wins(spark, tmp_path):
    w = '"window": {"start": "2019-07-03 10:15:00", "end": "2019-07-03 10:20:00"}'
    day = '"window": {"start": "2019-07-03 00:00:00", "end": "2019-07-04 00:00:00"}'
    rows = [("a", 1, '{"category": "GLOBAL_EVENTS", "output": {"snapshot": 20, %s}}' % w),
            ("b", 2, '{"category": "GLOBAL_EVENTS", "output": {"snapshot": 20, %s}}' % w),
            ("c", 3, '{"category": "GLOBAL_EVENTS", "output": {"snapshot": 5, %s}}' % w),
            ("d", 4, '{"category": "DAILY_HASHTAGS", "output": {"events": 10, %s, "collection": [{"key": "spark", "tag": "Spark", "score": 10}]}}' % day),
            ("e", 5, '{"category": "DAILY_HASHTAGS", "output": {"events": 20, %s, "collection": [{"key": "spark", "tag": "Spark", "score": 20}]}}' % day),
            ("f", 6, '{"category": "DAILY_HASHTAGS", "output": {"events": 10, %s, "collection": [{"key": "spark", "tag": "spark", "score": 10}]}}' % day)]
    df = _result(spark, rows)
    replay = df.unionByName(df)
    for name, log in (("once", df), ("twice", replay)):
        out = str(tmp_path / name)
        store.merge(log, out)
        [act] = store.activity(spark, out).collect()
        assert (act["doc_id"], act["events"]) == ("snap_20190703102000", 45)
        [tot] = store.daily_totals(spark, out).collect()
        assert (tot["doc_id"], tot["processed_events"], tot["occurrences"]) == ("day_20190704000000", 40, 30)
        [tag] = store.daily_hashtags(spark, out).collect()
        assert (tag["tag"], tag["score"]) == ("spark", 10)


def test_older_trends_never_replace_newer(spark, tmp_path):
    t = '{"category": "TRENDING_HASHTAGS", "output": {"window": {"start": "%s", "end": "%s"}, "collection": [{"key": "%s", "tag": "%s", "score": 1}]}}'
    df = _result(spark, [("n", 1, t % ("2019-07-03 10:30:00", "2019-07-03 11:00:00", "new", "new")),
                         ("o", 2, t % ("2019-07-03 10:00:00", "2019-07-03 10:30:00", "old", "old"))])
    store.merge(df, str(tmp_path))
    [r] = store.current_trends(spark, str(tmp_path)).collect()
    assert r["window_end"] == "2019-07-03 11:00:00" and r["hashtags"][0]["key"] == "new"


def test_push_rejects_in_order(spark):
    import base64
    good = base64.b64encode(b'{"id": "1", "timestamp": 10.0, "coordinates": [1.5, 2.5]}').decode()
    bad_utf8 = base64.b64encode(b"\xff\xfe{}").decode()
    not_obj = base64.b64encode(b"[1]").decode()
    no_coords = base64.b64encode(b'{"id": "2"}').decode()
    bodies = [None, "{}", '{"message": "x"}', '{"message": {}}', '{"message": {"data": "%%%"}}',
              '{"message": {"data": "%s"}}' % bad_utf8, '{"message": {"data": "%s"}}' % not_obj,
              '{"message": {"data": "%s"}}' % no_coords, '{"message": {"data": "%s", "messageId": "m"}}' % good]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 1), b) for i, b in enumerate(bodies)],
                               "request_id long, received_at timestamp_ntz, body string")
    got = [r["reject_reason"] for r in messages.push_points(df).orderBy("request_id").collect()]
    assert got == ["no_body", "no_message", "no_message", "no_data", "bad_base64", "bad_utf8", "bad_json",
                   "no_coordinates", None]
    last = messages.push_points(df).where("request_id = 8").first()
    assert (last["lon"], last["lat"], last["message_id"], last["ts"]) == (1.5, 2.5, "m", dt.datetime(1970, 1, 1, 0, 0, 10))


def test_has_field_counts_null_values(spark):
    df = spark.createDataFrame([("1", dt.datetime(2026, 3, 1), b'{"venue": null}', None),
                                ("2", dt.datetime(2026, 3, 1), b"{}", None),
                                ("3", dt.datetime(2026, 3, 1), b'{"a": {"venue": 1}}', None),
                                ("4", dt.datetime(2026, 3, 1), b'{"venue": {"id": 1}}', None)],
                               "message_id string, publish_time timestamp_ntz, data binary, attributes map<string,string>")
    got = {r["message_id"]: r["venue_is_null"] for r in messages.has_field(df).collect()}
    assert got == {"1": True, "4": False}


def test_json_must_be_one_object(spark):
    from geotrend.functions.payload import is_json_object
    from geotrend.functions.timefmt import seconds_to_timestamp

    # Deliberately malformed payloads, made up for the test.
    texts = ['{"id":"1"}', ' {"a": [1, {"b": 2}]} ', '{"id":"1"} junk', '{"id":"1"},{}', "{'id':'1'}", "[1]", "5", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", is_json_object(F.col("text")).alias("ok"))
    assert [r.ok for r in rows.orderBy("i").collect()] == [True, True] + [False] * 7
    late = spark.createDataFrame([(1.7e9,), (1.7e15,), (None,)], "s double").select(seconds_to_timestamp(F.col("s")).isNull().alias("none"))
    assert [r.none for r in late.collect()] == [False, True, True]
