"""The whole chain from landed statuses to the serving tables, stage by stage through stored topics.

The listener appends posts to the input topic, the analytics count them and append results to the
output topic, and the store folds those into the serving tables.  Each stage reads only what the one
before committed, version by version, and commits under the same number.  So a run that broke off is
finished by the next one, and nothing is counted twice: message ids are those of the posts, and a
post that comes again, in the same run or a later one, is left out by the analytics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.operators import messages, statuses as st, store
from geotrend.operators.ledger import Ledger, Table
from geotrend.operators.serving import serving_rows
from geotrend.plans import outbox
from geotrend.plans.common import run_dir, table
from geotrend.plans.posts import status_reasons

INPUT = {
    "topic": Table("message_id string, publish_time timestamp, data binary, attributes map<string,string>"),
    "set_aside": Table("id long, reason string"),
}


def listen(statuses: DataFrame, out: str) -> None:
    """Append the posts of landed statuses to the input topic, and set the others aside with a reason."""
    ledger = Ledger(statuses.sparkSession, f"{out}/input", INPUT)
    posts = messages.with_payload(st.clean_posts(statuses, box=st.WORLD))
    # Copies of a post have the same time, so they share a part.
    day = F.date_format(F.timestamp_seconds("timestamp"), "yyyyMMdd")
    ledger.write("topic", posts.select(F.col("id").alias("message_id"), F.current_timestamp().alias("publish_time"), "data",
                                       F.create_map(F.lit("event_id"), "id").alias("attributes"), day.alias("part")))
    ledger.write("set_aside", status_reasons(statuses).where("reason is not null").withColumn("part", F.lit("all")))
    ledger.commit()


def analyse(spark: SparkSession, out: str) -> None:
    """Count the posts of input versions that have no results yet, and publish what changed."""
    topic = Ledger(spark, f"{out}/input", INPUT)
    for version in range(Ledger(spark, f"{out}/output", outbox.TABLES).version, topic.version):
        posts = messages.decoded_posts(topic.fresh("topic", "message_id", version)).where("hashtags is not null")
        outbox.publish(messages.message_occurrences(messages.assign_event_time(posts)), f"{out}/output", version)


def serve(spark: SparkSession, out: str) -> None:
    """Fold the output versions that are not in the serving tables yet."""
    topic = Ledger(spark, f"{out}/output", outbox.TABLES)
    for version in range(store.next_version(spark, f"{out}/serving"), topic.version):
        store.merge(topic.added("topic", version), f"{out}/serving", version)


def run(statuses: DataFrame, out: str) -> None:
    """All stages over ``statuses``, on top of what earlier runs left under ``out``."""
    listen(statuses, out)
    analyse(statuses.sparkSession, out)
    serve(statuses.sparkSession, out)


def served(spark: SparkSession, out: str) -> DataFrame:
    """The four serving tables as one keyed frame; a day's value is its occurrences."""
    serving = f"{out}/serving"
    daily = store.daily_totals(spark, serving).withColumn("processed_events", F.col("occurrences"))
    return serving_rows(store.activity(spark, serving), daily, store.daily_hashtags(spark, serving), store.current_trends(spark, serving))


def statuses_to_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Landed statuses through both topics into the four serving tables."""
    out = run_dir(spark, "statuses_to_serving")
    run(table(spark, folder, "statuses"), out)
    return served(spark, out)
