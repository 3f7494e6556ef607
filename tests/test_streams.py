"""Streams replayed in arrival order, across a stop and a restart, against batch forms."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, duck_rows, spark_rows
from geotrend.operators import messages
from geotrend.operators.statuses import WORLD, post_rows
from geotrend.plans import serving
from geotrend.plans.common import table
from geotrend.streaming import jobs


@pytest.fixture(scope="module")
def sample(data_root):
    return str(Path(data_root) / "sf0.01")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_status_stream_holds_each_kept_id_once(spark, data_root, name):
    sample = str(Path(data_root) / name)
    got = jobs.statuses_stream_ingest(spark, sample)
    assert got.count() == got.select("id").distinct().count()
    want = post_rows(table(spark, sample, "statuses"), box=WORLD)
    cols = ["id", "ts", "lon", "lat", "hashtags", "ingested_at"]
    g, w = spark_rows(got.select(*cols)), spark_rows(want.select(*cols))
    assert g == w, diff(g, w)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_dots_are_every_good_request_once(spark, data_root, name):
    sample = str(Path(data_root) / name)
    got = jobs.live_dots(spark, sample)
    want = (messages.push_points(table(spark, sample, "push_requests")).where(F.col("reject_reason").isNull())
            .select("request_id", "ts", "lon", "lat"))
    g = spark_rows(got.select("request_id", "ts", F.col("feature.geometry.coordinates")[0],
                              F.col("feature.geometry.coordinates")[1]))
    w = spark_rows(want)
    assert g == w, diff(g, w)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_store_stream_equals_batch_store(spark, data_root, name):
    sample = str(Path(data_root) / name)
    g = spark_rows(jobs.serving_store_stream(spark, sample))
    w = spark_rows(serving.serving_store_update(spark, sample))
    assert g == w, diff(g, w)


BOUNDS_SQL = """
WITH t AS (
    SELECT message_id, publish_time, map_extract_value(attributes, 'event_id') AS attr_id, try(decode(data)) AS txt
    FROM topic_messages
), p AS (
    SELECT message_id, publish_time, coalesce(attr_id, json_extract_string(txt, '$.id')) AS event_id,
           make_timestamp(CAST(floor(TRY_CAST(json_extract(txt, '$.timestamp') AS DOUBLE)) * 1000000 AS BIGINT)) AS ts,
           TRY_CAST(json_extract(txt, '$.hashtags') AS STRUCT(tag VARCHAR, "key" VARCHAR)[]) AS hashtags
    FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), timed AS (
    SELECT *, max(ts) OVER (ORDER BY publish_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM p WHERE hashtags IS NOT NULL AND ts IS NOT NULL
), ontime AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(event_id, message_id) ORDER BY publish_time) AS rn
                   FROM timed WHERE seen IS NULL OR ts >= seen - INTERVAL 10 MINUTE) WHERE rn = 1
), occ_low AS (
    SELECT ts, h.tag AS tag, h."key" AS "key" FROM (SELECT ts, unnest(hashtags) AS h FROM ontime)
    WHERE h.tag IS NOT NULL AND h."key" IS NOT NULL
), occ_high AS (
    SELECT ts, h.tag AS tag, h."key" AS "key" FROM (SELECT ts, unnest(hashtags) AS h FROM timed)
    WHERE h.tag IS NOT NULL AND h."key" IS NOT NULL
)
SELECT '{bucket}' AS b, time_bucket(INTERVAL {bucket}, ts) AS w, {keys}, count(*) FROM {occ} GROUP BY ALL
"""


def _bounds(con, bucket, keys, occ):
    rows = con.execute(BOUNDS_SQL.format(bucket=bucket, keys=keys, occ=occ)).fetchall()
    return {tuple(r[1:-1]): r[-1] for r in rows}


def _check_bounds(got, low, high):
    for k, v in low.items():
        assert got.get(k, 0) >= v, (k, got.get(k), v)
    for k, v in got.items():
        assert v <= high.get(k, 0), (k, v, high.get(k))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_analytics_stream_scores_lie_within_lateness_bounds(spark, data_root, name):
    sample = str(Path(data_root) / name)
    rows = jobs.hashtag_analytics_stream(spark, sample).collect()
    con = duck(sample)
    daily = {(r["window_start"].replace(tzinfo=None), r["key"], r["tag"]): r["score"]
             for r in rows if r["category"] == "DAILY_HASHTAGS"}
    _check_bounds(daily, _bounds(con, "1 DAY", '"key", tag', "occ_low"), _bounds(con, "1 DAY", '"key", tag', "occ_high"))
    act = {(r["window_start"].replace(tzinfo=None), 1): r["score"] for r in rows if r["category"] == "GLOBAL_EVENTS"}
    _check_bounds(act, _bounds(con, "5 MINUTE", "1", "occ_low"), _bounds(con, "5 MINUTE", "1", "occ_high"))
    trends = [r for r in rows if r["category"] == "TRENDING_HASHTAGS"]
    by_window = {}
    for r in trends:
        by_window.setdefault(r["window_start"], []).append(r)
    for ranked in by_window.values():
        ranked.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 5
        assert ranked == sorted(ranked, key=lambda r: (-r["score"], r["key"].encode(), r["tag"].encode()))


def test_live_trending_scores_lie_within_lateness_bounds(spark, sample):
    rows = jobs.live_trending(spark, sample).collect()
    con = duck(sample)
    low = _bounds(con, "30 MINUTE", '"key", tag', "occ_low")
    high = _bounds(con, "30 MINUTE", '"key", tag', "occ_high")
    got = {(r["window_start"].replace(tzinfo=None), r["key"], r["tag"]): r["score"] for r in rows}
    for k, v in got.items():
        assert low.get(k, 0) <= v <= high.get(k, 0), (k, v)
    assert len(got) == len(rows)


def test_refresh_clusters_cover_open_views(spark, sample):
    rows = jobs.refresh_clusters(spark, sample).collect()
    assert rows and all(r["point_count"] >= 1 for r in rows)
    assert len({r["refresh"] for r in rows}) == 1


def _groups(rows, keys):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["pane_index"])
    return out


def test_activity_panes_stream_follow_the_count_trigger(spark, sample):
    rows = jobs.activity_panes_stream(spark, sample).collect()
    con = duck(sample)
    low, high = _bounds(con, "5 MINUTE", "1", "occ_low"), _bounds(con, "5 MINUTE", "1", "occ_high")
    for (start,), panes in _groups(rows, ["window_start"]).items():
        assert [p["pane_index"] for p in panes] == list(range(len(panes)))
        assert all(p["snapshot"] == 20 for p in panes[:-1]) and 0 < panes[-1]["snapshot"] <= 20
        total = sum(p["snapshot"] for p in panes)
        key = (start.replace(tzinfo=None), 1)
        assert total <= high.get(key, 0)
        if panes[-1]["snapshot"] < 20:
            assert total >= low.get(key, 0)


def test_daily_panes_stream_accumulate_by_ten(spark, sample):
    rows = jobs.daily_panes_stream(spark, sample).collect()
    con = duck(sample)
    high = _bounds(con, "1 DAY", '"key", tag', "occ_high")
    for (start, key, tag), panes in _groups(rows, ["window_start", "key", "tag"]).items():
        assert [p["pane_index"] for p in panes] == list(range(len(panes)))
        assert all(p["score"] == 10 * (i + 1) for i, p in enumerate(panes[:-1]))
        assert 10 * (len(panes) - 1) < panes[-1]["score"] <= 10 * len(panes)
        assert panes[-1]["score"] <= high.get((start.replace(tzinfo=None), key, tag), 0)


def test_incremental_leaders_equal_a_full_rerank_of_the_log(spark, sample):
    from geotrend.operators import topk
    from geotrend.streaming import analytics

    out = jobs.backfill(spark, sample, "topic_messages", "publish_time", "trending-check", analytics.trending_stream)
    latest = analytics.latest_counts(spark.read.parquet(f"{out}/log"), ["window_start", "key", "tag"])
    full = topk.top_n_per_group(latest, ["window_start"], 5).select("window_start", "rank", "key", "tag", "score")
    kept = analytics.leaders(spark, out)
    g, w = spark_rows(kept), spark_rows(full)
    assert g == w, diff(g, w)


def test_leaders_survive_a_crash_in_the_middle_of_a_batch(spark, tmp_path, monkeypatch):
    """Counts are made up."""
    import datetime as dt

    from geotrend.operators.ledger import Ledger
    from geotrend.streaming import analytics
    from geotrend.streaming.sinks import create_empty

    out, start = str(tmp_path), dt.datetime(2026, 3, 1)
    create_empty(spark, f"{out}/log", analytics.LOG, ["batch_id"])

    def counts(*rows):
        return spark.createDataFrame([(start, start, k, k, n) for k, n in rows], "window_start timestamp, window_end timestamp, key string, tag string, score long")

    def crash(*_):
        raise OSError("made-up crash")

    read = lambda: [(r["rank"], r["key"], r["score"]) for r in analytics.leaders(spark, out).orderBy("rank").collect()]
    analytics.refresh_top(counts(("a", 5), ("b", 3)), 0, out, 2)
    with monkeypatch.context() as patched:
        patched.setattr(Ledger, "commit", crash)
        with pytest.raises(OSError):
            analytics.refresh_top(counts(("c", 4)), 1, out, 2)
    assert read() == [(1, "a", 5), (2, "b", 3)]
    analytics.refresh_top(counts(("c", 4)), 1, out, 2)
    assert read() == [(1, "a", 5), (2, "c", 4)]
