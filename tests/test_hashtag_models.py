"""Hashtag jobs against brute-force models (see models.py)."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows, spark_rows
from geotrend.plans import hashtags, posts
from models import MODELS, model_db

JOBS = {
    "explode_hashtags": posts.explode_hashtags,
    "key_hashtags": posts.key_hashtags,
    "filter_valid_hashtags": posts.filter_valid_hashtags,
    "hashtag_spellings": posts.hashtag_spellings,
    "hashtag_counts": hashtags.hashtag_counts,
    "daily_hashtag_counts": hashtags.daily_hashtag_counts,
    "activity_counts": hashtags.activity_counts,
    "trending_hashtags": hashtags.trending_hashtags,
    "top_n": hashtags.top_n,
    "bottom_n": hashtags.bottom_n,
    "top_n_per_key": hashtags.top_n_per_key,
    "bottom_n_per_key": hashtags.bottom_n_per_key,
    "daily_hashtag_leaderboard": hashtags.daily_hashtag_leaderboard,
    "accumulating_panes": hashtags.accumulating_panes,
    "discarding_panes": hashtags.discarding_panes,
    "hashtag_first_seen": hashtags.hashtag_first_seen,
    "hashtag_reach": hashtags.hashtag_reach,
    "related_hashtags": hashtags.related_hashtags,
    "breakout_hashtags": hashtags.breakout_hashtags,
    "daily_restatements": hashtags.daily_restatements,
}


@pytest.fixture(scope="module")
def models(folder):
    return model_db(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_model(spark, folder, models, name):
    want = duck_rows(models, MODELS[name])
    got = spark_rows(JOBS[name](spark, folder))
    assert got == want, diff(got, want)


def test_batches_hold_consecutive_scores(spark, folder):
    counts = {(r[0], r[2], r[3]): r[4] for r in hashtags.daily_hashtag_counts(spark, folder).collect()}
    batches = hashtags.batch_scores(spark, folder).collect()
    by_day = {}
    for b in batches:
        by_day.setdefault(b["window_start"], []).append(b)
    for day, rows in by_day.items():
        rows.sort(key=lambda r: r["batch"])
        assert [r["batch"] for r in rows] == list(range(len(rows)))
        flat = [(e["key"], e["tag"], e["score"]) for r in rows for e in r["collection"]]
        want = sorted((k, t, s) for (d, k, t), s in counts.items() if d == day)
        assert flat == sorted(flat, key=lambda x: (x[0].encode(), x[1].encode()))
        assert sorted(flat) == want
        assert all(len(r["collection"]) == 50 for r in rows[:-1])
        assert all(r["events"] == sum(e["score"] for e in r["collection"]) for r in rows)


def test_daily_result_batches_pack_panes_in_order(spark, folder):
    pane_rows = hashtags.accumulating_panes(spark, folder).collect()
    batches = hashtags.daily_result_batches(spark, folder).collect()
    for day in {r["window_start"] for r in pane_rows}:
        want = sorted(((r["pane_index"], r["key"].encode(), r["tag"].encode(), r["score"])
                       for r in pane_rows if r["window_start"] == day))
        rows = sorted((b for b in batches if b["window_start"] == day), key=lambda b: b["batch"])
        got = [e for b in rows for e in b["collection"]]
        assert len(got) == len(want)
        assert [(e["key"], e["tag"], e["score"]) for e in got] == [(k.decode(), t.decode(), s) for _, k, t, s in want]


def test_trend_lists_follow_ranks(spark, folder):
    ranked = hashtags.trending_hashtags(spark, folder).collect()
    lists = {r["window_start"]: r["hashtags"] for r in hashtags.trend_lists(spark, folder).collect()}
    want = {}
    for r in sorted(ranked, key=lambda r: r["rank"]):
        want.setdefault(r["window_start"], []).append((r["key"], r["tag"], r["score"]))
    assert {k: [tuple(e) for e in v] for k, v in lists.items()} == want


def test_clean_posts_and_points_agree_with_model(spark, folder, models):
    want_ids = {str(r[0]) for r in models.execute("SELECT id FROM posts").fetchall()}
    clean = posts.clean_posts(spark, folder)
    assert {r["id"] for r in clean.select("id").collect()} == want_ids
    tags = duck_rows(models, "SELECT CAST(id AS VARCHAR), list(tag ORDER BY idx), list(key ORDER BY idx) FROM valid GROUP BY id")
    got = spark_rows(clean.where(F.size("hashtags") > 0)
                     .select("id", F.col("hashtags.tag"), F.col("hashtags.key")))
    assert got == tags, diff(got, tags)
    feats = posts.point_features(spark, folder).collect()
    assert all(f["feature"]["geometry"]["coordinates"] == [f["lon"], f["lat"]] for f in feats)
    assert len(feats) == len(want_ids)
