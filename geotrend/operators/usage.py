"""How widely hashtags are used, and which are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.operators.topk import top_n_per_group

#: Parts into which the pairs of one hashtag are split where they meet its count.
SALTS = 16


def reach(posts: DataFrame) -> DataFrame:
    """Per day and key: occurrences, distinct authors, and the busiest author with its share.

    ``posts`` has ``ts``, ``user_id`` and keyed ``hashtags``.  Occurrences are first counted per
    author, so a hot hashtag is split by its authors and nothing keeps a set of them; a key's
    authors are then folded per task before they meet.
    """
    each = posts.select(F.to_date("ts").alias("day"), "user_id", F.explode("hashtags.key").alias("key"))
    by_author = each.groupBy("day", "key", "user_id").agg(F.count("*").alias("n"))
    top = F.max(F.struct("n", (-F.col("user_id")).alias("user_id")))  # the smallest id among equals
    return (by_author.groupBy("day", "key").agg(F.sum("n").alias("score"), F.count("*").alias("authors"), top.alias("top"))
            .select("day", "key", "score", "authors", (-F.col("top.user_id")).alias("top_user_id"), (F.col("top.n") / F.col("score")).alias("top_share")))


def related(posts: DataFrame, n: int = 5) -> DataFrame:
    """For every key, the ``n`` others whose posts overlap most with its own (Jaccard similarity).

    Only keys that share a post can overlap, so pairs come from the few keys of each post and are
    counted per task first; keys that never meet cost nothing.  A hashtag that meets most others has
    one row for each: these are split by a salt where they meet its count, and every task keeps its
    best ``n`` before the rows of a key come together.
    """
    keys = posts.select(F.array_sort(F.array_distinct("hashtags.key")).alias("keys")).where(F.size("keys") > 0)
    sizes = keys.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("posts"))
    later = F.expr("slice(keys, place + 2, size(keys))")
    pairs = (keys.where(F.size("keys") > 1).select("keys", F.posexplode("keys").alias("place", "a"))
             .select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count("*").alias("together")))
    copies = sizes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))

    def counted(rows: DataFrame, side: str, other: str) -> DataFrame:
        salted = rows.withColumn("salt", F.pmod(F.hash(other), F.lit(SALTS)))
        return salted.join(copies.select(F.col("key").alias(side), "salt", F.col("posts").alias(f"{side}_posts")), [side, "salt"]).drop("salt")

    both = counted(counted(pairs, "a", "b"), "b", "a")
    overlap = F.col("together") / (F.col("a_posts") + F.col("b_posts") - F.col("together"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("key"), F.col("b").alias("related_key")), F.struct(F.col("b").alias("key"), F.col("a").alias("related_key"))))
    rows = both.select(ways.alias("way"), "together", overlap.alias("overlap")).select("way.*", "together", "overlap")
    return top_n_per_group(rows, ["key"], n, by="overlap", ties=("related_key",)).select(
        "key", F.col("rank").cast("int").alias("rank"), "related_key", "together", "overlap")
