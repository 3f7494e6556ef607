"""Publishing jobs: the payload parses back to the post exactly, and the kept posts match a model."""

from pyspark.sql import functions as F

from compare import diff, spark_rows
from geotrend.plans import posts
from geotrend.schemas import POST
from models import model_db

KEPT_IN_BOX = """
SELECT CAST(id AS VARCHAR) FROM (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY ingested_at NULLS LAST, text NULLS LAST) AS rn
    FROM statuses
    WHERE len(coordinates.coordinates) >= 2
      AND coordinates.coordinates[1] BETWEEN -180 AND 180 AND coordinates.coordinates[2] BETWEEN -90 AND 90
      AND try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') IS NOT NULL)
WHERE rn = 1
"""


def test_listener_publishes_each_located_post_once(spark, folder):
    got = posts.listener_publish(spark, folder)
    ids = [r["id"] for r in got.select("id").collect()]
    want = {r[0] for r in model_db(folder).execute(KEPT_IN_BOX).fetchall()}
    assert len(ids) == len(set(ids)) and set(ids) == want
    assert got.where(F.col("event_id") != F.col("id")).count() == 0
    parsed = got.select(F.from_json(F.decode("data", "UTF-8"), POST).alias("p"), "id", "timestamp", "hashtags", "coordinates")
    fields = ["id", "timestamp", "hashtags", "coordinates"]
    g = spark_rows(parsed.select(*[F.col("p")[f] for f in fields]), digits=9)
    w = spark_rows(parsed.select(*fields), digits=9)
    assert g == w, diff(g, w)


def test_published_posts_round_trip(spark, folder):
    msgs = posts.publish_posts(spark, folder)
    clean = posts.clean_posts(spark, folder)
    back = msgs.select(F.from_json(F.decode("data", "UTF-8"), POST).alias("p"), "event_id")
    assert back.where(F.col("p.id") != F.col("event_id")).count() == 0
    g = spark_rows(back.select("p.id", "p.timestamp", "p.hashtags", "p.coordinates"), digits=9)
    w = spark_rows(clean, digits=9)
    assert g == w, diff(g, w)
    names = msgs.select(F.sort_array(F.json_object_keys(F.decode("data", "UTF-8"))).alias("k")).distinct().collect()
    assert [r["k"] for r in names] == [["coordinates", "hashtags", "id", "timestamp"]]
