"""Brute-force models of the hashtag jobs: DuckDB over the tables plus a plain-Python key.

The key rule is restated here on its own (first 16 code points, NFKD, ASCII
only, lower case) so the models do not share code with the jobs.
"""

from __future__ import annotations

import unicodedata

from compare import duck


def plain_key(tag):
    if tag is None:
        return None
    return unicodedata.normalize("NFKD", tag[:16]).encode("ascii", "ignore").decode("ascii").lower()


def model_db(folder: str):
    con = duck(folder)
    con.create_function("plain_key", plain_key, ["VARCHAR"], "VARCHAR", null_handling="special")
    con.execute(POSTS_SQL)
    return con


POSTS_SQL = """
CREATE TEMP TABLE posts AS
WITH kept AS (
    SELECT id, user_id, entities, ingested_at, text,
           coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat,
           try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts
    FROM statuses
    WHERE len(coordinates.coordinates) >= 2
      AND coordinates.coordinates[1] IS NOT NULL AND coordinates.coordinates[2] IS NOT NULL
), first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at NULLS LAST, text NULLS LAST) AS rn
                   FROM kept WHERE ts IS NOT NULL)
    WHERE rn = 1
)
SELECT id, user_id, ingested_at, ts, lon, lat, entities FROM first;

CREATE TEMP TABLE entity AS
SELECT id, idx, h.text AS tag, plain_key(h.text) AS key
FROM (SELECT id, unnest(entities.hashtags) AS h, generate_subscripts(entities.hashtags, 1) AS idx
      FROM posts WHERE entities IS NOT NULL AND entities.hashtags IS NOT NULL);

CREATE TEMP TABLE valid AS
SELECT id, idx, tag, key FROM entity WHERE tag IS NOT NULL AND length(key) >= 3;

CREATE TEMP TABLE occ AS
SELECT CAST(p.id AS VARCHAR) AS id, p.ts,
       CAST(row_number() OVER (PARTITION BY v.id ORDER BY v.idx) - 1 AS INTEGER) AS pos, v.key, v.tag
FROM valid v JOIN posts p USING (id)
WHERE p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90;
"""

MODELS = {
    "hashtag_first_seen": """
        SELECT v.key, arg_min(v.tag, (p.ts, p.id, v.idx)), CAST(arg_min(p.id, (p.ts, p.id, v.idx)) AS VARCHAR),
               min(p.ts), arg_min(p.lon, (p.ts, p.id, v.idx)), arg_min(p.lat, (p.ts, p.id, v.idx)), count(*)
        FROM valid v JOIN posts p USING (id)
        WHERE p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90
        GROUP BY v.key""",
    "explode_hashtags": "SELECT id, ts, pos, key, tag FROM occ",
    "hashtag_counts": "SELECT key, tag, count(*) AS score FROM occ GROUP BY ALL",
    "daily_hashtag_counts": """
        SELECT time_bucket(INTERVAL 1 DAY, ts) AS window_start, time_bucket(INTERVAL 1 DAY, ts) + INTERVAL 1 DAY,
               key, tag, count(*) FROM occ GROUP BY ALL""",
    "activity_counts": """
        SELECT time_bucket(INTERVAL 5 MINUTE, ts), time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE, count(*)
        FROM occ GROUP BY ALL""",
    "trending_hashtags": """
        SELECT window_start, CAST(rank AS INTEGER), key, tag, score FROM (
            SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, key, tag) AS rank FROM (
                SELECT time_bucket(INTERVAL 30 MINUTE, ts) AS window_start, key, tag, count(*) AS score
                FROM occ GROUP BY ALL))
        WHERE rank <= 5""",
    "top_n": """
        SELECT CAST(row_number() OVER (ORDER BY score DESC, key, tag) AS INTEGER), key, tag, score
        FROM (SELECT key, tag, count(*) AS score FROM occ GROUP BY ALL)
        ORDER BY score DESC, key, tag LIMIT 10""",
    "bottom_n": """
        SELECT CAST(row_number() OVER (ORDER BY score, key, tag) AS INTEGER), key, tag, score
        FROM (SELECT key, tag, count(*) AS score FROM occ GROUP BY ALL)
        ORDER BY score, key, tag LIMIT 10""",
    "top_n_per_key": """
        SELECT key, CAST(rank AS INTEGER), tag, score FROM (
            SELECT *, row_number() OVER (PARTITION BY key ORDER BY score DESC, tag) AS rank
            FROM (SELECT key, tag, count(*) AS score FROM occ GROUP BY ALL))
        WHERE rank <= 3""",
    "bottom_n_per_key": """
        SELECT window_start, CAST(rank AS INTEGER), key, tag, score FROM (
            SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score, key, tag) AS rank
            FROM (SELECT time_bucket(INTERVAL 1 DAY, ts) AS window_start, key, tag, count(*) AS score
                  FROM occ GROUP BY ALL))
        WHERE rank <= 3""",
    "daily_hashtag_leaderboard": """
        WITH c AS (SELECT time_bucket(INTERVAL 1 DAY, ts) AS d, key, tag, count(*) AS score FROM occ GROUP BY ALL),
        k AS (SELECT d, key, sum(score) AS score, arg_min(tag, (-score, tag)) AS tag FROM c GROUP BY ALL)
        SELECT d, CAST(rank AS INTEGER), key, tag, score FROM (
            SELECT *, row_number() OVER (PARTITION BY d ORDER BY score DESC, key) AS rank FROM k)
        WHERE rank <= 10""",
    "hashtag_spellings": """
        SELECT key, list_sort(list(tag)), CAST(count(*) AS INTEGER), sum(score)
        FROM (SELECT key, tag, count(*) AS score FROM occ GROUP BY ALL) GROUP BY key""",
    "key_hashtags": """
        SELECT tag, plain_key(tag), coalesce(length(plain_key(tag)) >= 3, false)
        FROM (SELECT DISTINCT h.text AS tag FROM (SELECT unnest(entities.hashtags) AS h FROM statuses))
        WHERE tag IS NOT NULL""",
    "filter_valid_hashtags": """
        SELECT id, CAST(idx - 1 AS INTEGER), tag, key FROM (
            SELECT id, h.text AS tag, plain_key(h.text) AS key, idx FROM (
                SELECT id, unnest(entities.hashtags) AS h, generate_subscripts(entities.hashtags, 1) AS idx
                FROM statuses WHERE entities.hashtags IS NOT NULL))
        WHERE length(key) >= 3""",
    "accumulating_panes": """
        WITH c AS (SELECT time_bucket(INTERVAL 1 DAY, ts) AS w, key, tag, count(*) AS t FROM occ GROUP BY ALL)
        SELECT w, key, tag, CAST(i AS INTEGER), least((i + 1) * 10, t)
        FROM (SELECT *, unnest(range(0, CAST(ceil(t / 10) AS BIGINT))) AS i FROM c)""",
    "discarding_panes": """
        WITH c AS (SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS w, count(*) AS t FROM occ GROUP BY ALL)
        SELECT w, CAST(i AS INTEGER), least(20, t - i * 20)
        FROM (SELECT *, unnest(range(0, CAST(ceil(t / 20) AS BIGINT))) AS i FROM c)""",
    "hashtag_reach": """
        WITH by_author AS (SELECT CAST(o.ts AS DATE) AS day, o.key, p.user_id, count(*) AS n
                           FROM occ o JOIN posts p ON CAST(p.id AS VARCHAR) = o.id GROUP BY ALL)
        SELECT day, key, sum(n), count(*), arg_min(user_id, (-n, user_id)), max(n) / sum(n) FROM by_author GROUP BY day, key""",
    "related_hashtags": """
        WITH uses AS (SELECT DISTINCT id, key FROM occ),
        sizes AS (SELECT key, count(*) AS n FROM uses GROUP BY key),
        pairs AS (SELECT a.key, b.key AS related_key, count(*) AS together
                  FROM uses a JOIN uses b ON a.id = b.id AND a.key <> b.key GROUP BY ALL),
        scored AS (SELECT p.*, together / (x.n + y.n - together) AS overlap
                   FROM pairs p JOIN sizes x ON x.key = p.key JOIN sizes y ON y.key = p.related_key)
        SELECT key, CAST(rank AS INTEGER), related_key, together, overlap FROM (
            SELECT *, row_number() OVER (PARTITION BY key ORDER BY overlap DESC, related_key) AS rank FROM scored)
        WHERE rank <= 5""",
    "daily_restatements": """
        WITH days AS (SELECT CAST(p.ingested_at AS DATE) AS arrival_day, CAST(o.ts AS DATE) AS day, o.key, o.tag, count(*) AS n
                      FROM occ o JOIN posts p ON CAST(p.id AS VARCHAR) = o.id GROUP BY ALL),
        running AS (SELECT *, sum(n) OVER (PARTITION BY day, key, tag ORDER BY arrival_day) AS new_score FROM days)
        SELECT arrival_day, day, key, tag, new_score - n, new_score FROM running WHERE arrival_day > day""",
    "breakout_hashtags": """
        WITH c AS (SELECT time_bucket(INTERVAL 30 MINUTE, ts) AS w, key, count(*) AS score FROM occ GROUP BY ALL),
        b AS (SELECT c.w, c.key, c.score, coalesce(sum(p.score), 0) AS before
              FROM c LEFT JOIN c p ON p.key = c.key AND p.w < c.w AND p.w >= c.w - INTERVAL 1 DAY GROUP BY ALL)
        SELECT w, CAST(rank AS INTEGER), key, score, before, lift FROM (
            SELECT *, row_number() OVER (PARTITION BY w ORDER BY lift DESC, score DESC, key) AS rank
            FROM (SELECT *, 48 * score / (48 + before) AS lift FROM b))
        WHERE rank <= 5""",
}
