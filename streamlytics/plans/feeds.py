"""User feed jobs over landed feed lines (``seq, feed, received_at, line``).

Feeds: ``actions`` (``user_id,action``), ``scores`` (``user_id,score``) and ``amounts``
(``user_id,amount``). Time windows use the processing time ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.functions.timecols import utc_date
from streamlytics.operators.combine import co_map, union_all
from streamlytics.operators.records import FEED_VALUE_KINDS, feed_rejects, feed_rows, parse_feed
from streamlytics.operators.running import running
from streamlytics.operators.windows import sessions, tumbling
from streamlytics.tables import load


def _feed(spark, base_dir, which: str) -> DataFrame:
    return feed_rows(load(spark, base_dir, "feed_lines"), which)


def log_counts(actions: DataFrame, size: str = "1 minute") -> DataFrame:
    return tumbling(actions, ["user_id"], "received_at", size, {"lines": F.count(F.lit(1))})


def user_log_counts(spark, base_dir):
    """Action lines per user per 1-minute window."""
    return log_counts(_feed(spark, base_dir, "actions"))


def user_min_score(spark, base_dir):
    """Lowest score per user per 10-second window."""
    return tumbling(_feed(spark, base_dir, "scores"), ["user_id"], "received_at", "10 seconds",
                    {"min_score": F.min("score")})


def user_avg_amount_rounded(spark, base_dir):
    """Mean amount per user per 2-minute window, rounded half up to 2 places."""
    return tumbling(_feed(spark, base_dir, "amounts"), ["user_id"], "received_at", "2 minutes",
                    {"avg_amount": F.round(F.avg("amount"), 2)})


def user_avg_amount(spark, base_dir):
    """Unrounded mean amount per user per 10-second window."""
    return tumbling(_feed(spark, base_dir, "amounts"), ["user_id"], "received_at", "10 seconds",
                    {"avg_amount": F.avg("amount")})


def user_sessions(spark, base_dir, gap_seconds: int = 300):
    """Activity sessions per user: runs of action lines at most 5 minutes apart."""
    return sessions(_feed(spark, base_dir, "actions"), ["user_id"], "received_at",
                    gap_seconds, "seq")


def merged_numeric_feeds(spark, base_dir):
    """Scores and amounts as one stream of numeric user values, duplicates kept."""
    scores = _feed(spark, base_dir, "scores").select(
        "seq", "feed", "user_id", F.col("score").cast("double").alias("value"))
    amounts = _feed(spark, base_dir, "amounts").select(
        "seq", "feed", "user_id", F.col("amount").alias("value"))
    return union_all(scores, amounts)


def co_mapped_user_feeds(spark, base_dir):
    """Actions (upper-cased) and scores (as text) mapped to one text stream."""
    return co_map(
        _feed(spark, base_dir, "actions"), _feed(spark, base_dir, "scores"),
        {"seq": F.col("seq"), "user_id": F.col("user_id"), "item": F.upper("action")},
        {"seq": F.col("seq"), "user_id": F.col("user_id"), "item": F.col("score").cast("string")})


def transitions(actions: DataFrame, gap_seconds: int = 300, **kw) -> DataFrame:
    """How often an action follows another of the same user within ``gap_seconds``, and the mean
    time between the two. Actions are compared in lower case without spaces around them."""
    timed = actions.select("user_id", "seq", F.unix_micros("received_at").alias("at"), F.lower(F.trim("action")).alias("to_action"))
    line = F.struct("at", "seq", F.col("to_action").alias("action"))
    follows = running(timed, ["user_id"], ["at", "seq"], {"before": ("max", line)}, exclusive=True, **kw)
    gap = F.col("at") - F.col("before.at")
    return (follows.where(gap <= gap_seconds * 1_000_000).groupBy(F.col("before.action").alias("from_action"), "to_action")
            .agg(F.count(F.lit(1)).alias("times"), (F.avg(gap) / 1e6).alias("avg_seconds")))


def action_transitions(spark, base_dir):
    """How users go from one action to the next within a session."""
    return transitions(_feed(spark, base_dir, "actions"))


FUNNEL = ("view", "add", "buy", "checkout")


def funnel(actions: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per UTC day and step, the users who did all steps up to it in this order, others in between.

    A user's first view, the first add after it and so on are found one after the other, each as
    a minimum per user, so no user's lines have to meet in one task."""
    rows = actions.select(utc_date("received_at").alias("day"), "user_id", F.struct("received_at", "seq").alias("at"), F.lower(F.trim("action")).alias("action"))
    users = rows.groupBy("day", "user_id").agg(F.lit(0).alias("step"))
    reached, before = users, None
    for step, action in enumerate(steps, 1):
        own = rows.where(F.col("action") == action)
        if before is not None:
            own = own.join(before.withColumnRenamed("at", "after"), ["day", "user_id"]).where(F.col("at") > F.col("after"))
        before = own.groupBy("day", "user_id").agg(F.min("at").alias("at"))
        reached = reached.unionByName(before.select("day", "user_id", F.lit(step).alias("step")))
    counts = reached.groupBy("day").pivot("step", list(range(len(steps) + 1))).count().na.fill(0)
    lines = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(action).alias("action"), F.col(str(i)).alias("users"), F.col(str(i - 1)).alias("from"))
                                for i, action in enumerate(steps, 1)])).alias("s")
    return counts.select("day", lines).select("day", "s.step", "s.action", "s.users", F.when(F.col("s.from") > 0, F.col("s.users") / F.col("s.from")).alias("rate"))


def purchase_funnel(spark, base_dir):
    """How many users view, then add, then buy, then check out, per day."""
    return funnel(_feed(spark, base_dir, "actions"))


def daily_user_summary(spark, base_dir):
    """One row per user and day over the actions, scores and amounts feeds, from one scan."""
    lines = parse_feed(load(spark, base_dir, "feed_lines").where(F.col("feed").isin(*FEED_VALUE_KINDS)))
    kept = lines.where(F.col("reject_reason").isNull())
    return kept.groupBy(utc_date("received_at").alias("day"), "user_id").agg(
        F.count("action").alias("actions"), F.count("score").alias("scores"), F.avg("score").alias("avg_score"),
        F.count("amount").alias("amounts"), F.sum("amount").alias("total_amount"))


def feed_line_rejects(spark, base_dir):
    """Feed lines that cannot be parsed for their feed, with the reason."""
    return feed_rejects(load(spark, base_dir, "feed_lines")).select("seq", "feed", "line", "reason")


def write_feed_rejects(spark, base_dir, quarantine_path: str) -> None:
    """Write the quarantine table of unparseable feed lines."""
    feed_line_rejects(spark, base_dir).write.mode("overwrite").parquet(quarantine_path)


# DuckDB SQL of the expected results over the same tables, used by the tests

# Feed lines split into fields (trailing empty fields dropped) with the typed value.
FEED_FIELDS_SQL = """
SELECT seq, feed, received_at, line, f, f[1] AS user_id, f[2] AS v,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS score,
       CASE WHEN regexp_full_match(f[2], '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
            THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS amount
FROM (SELECT seq, feed, received_at, line,
             CASE WHEN line = '' THEN ['']
                  WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM feed_lines)
"""

ACTIONS_SQL = f"SELECT * FROM ({FEED_FIELDS_SQL}) WHERE feed = 'actions' AND len(f) >= 2"
SCORES_SQL = f"SELECT * FROM ({FEED_FIELDS_SQL}) WHERE feed = 'scores' AND len(f) >= 2 AND score IS NOT NULL"
AMOUNTS_SQL = f"SELECT * FROM ({FEED_FIELDS_SQL}) WHERE feed = 'amounts' AND len(f) >= 2 AND amount IS NOT NULL"


TRANSITIONS_SQL = f"""
SELECT from_action, to_action, count(*)::BIGINT AS times, avg(gap) / 1e6 AS avg_seconds FROM (
  SELECT lag(a) OVER w AS from_action, a AS to_action, epoch_us(received_at) - lag(epoch_us(received_at)) OVER w AS gap
  FROM (SELECT *, lower(trim(v)) AS a FROM ({ACTIONS_SQL})) WINDOW w AS (PARTITION BY user_id ORDER BY received_at, seq))
WHERE gap <= 300000000 GROUP BY from_action, to_action
"""

DAILY_USERS_SQL = f"""
SELECT received_at::DATE AS day, user_id, count(*) FILTER (feed = 'actions')::BIGINT AS actions,
       count(*) FILTER (feed = 'scores')::BIGINT AS scores, avg(score) FILTER (feed = 'scores') AS avg_score,
       count(*) FILTER (feed = 'amounts')::BIGINT AS amounts, sum(amount) FILTER (feed = 'amounts') AS total_amount
FROM ({FEED_FIELDS_SQL}) WHERE len(f) >= 2 AND (feed = 'actions' OR feed = 'scores' AND score IS NOT NULL
                                               OR feed = 'amounts' AND amount IS NOT NULL)
GROUP BY ALL
"""


def _window_sql(rows_sql: str, size_us: int, agg: str) -> str:
    return f"""
SELECT user_id, make_timestamp(b * {size_us}) AS window_start, make_timestamp(b * {size_us} + {size_us}) AS window_end,
       {agg}
FROM (SELECT *, epoch_us(received_at) // {size_us} AS b FROM ({rows_sql})) GROUP BY user_id, b
"""


ACTION_COUNTS_PER_MINUTE_SQL = _window_sql(ACTIONS_SQL, 60_000_000, "count(*)::BIGINT AS lines")
MIN_SCORE_PER_10S_SQL = _window_sql(SCORES_SQL, 10_000_000, "min(score) AS min_score")
ROUNDED_MEAN_AMOUNT_PER_2MIN_SQL = _window_sql(AMOUNTS_SQL, 120_000_000, "round(avg(amount), 2) AS avg_amount")
MEAN_AMOUNT_PER_10S_SQL = _window_sql(AMOUNTS_SQL, 10_000_000, "avg(amount) AS avg_amount")

ACTION_SESSIONS_SQL = f"""
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 300000000) AS session_end,
       count(*)::BIGINT AS lines
FROM (SELECT user_id, t, sum(new) OVER (PARTITION BY user_id ORDER BY t, seq) AS sid
      FROM (SELECT user_id, seq, epoch_us(received_at) AS t,
                   CASE WHEN epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY user_id ORDER BY epoch_us(received_at), seq) <= 300000000
                        THEN 0 ELSE 1 END AS new
            FROM ({ACTIONS_SQL})))
GROUP BY user_id, sid
"""

NUMERIC_FEEDS_SQL = f"""
SELECT seq, feed, user_id, score::DOUBLE AS value FROM ({SCORES_SQL})
UNION ALL SELECT seq, feed, user_id, amount AS value FROM ({AMOUNTS_SQL})
"""

CO_MAPPED_FEEDS_SQL = f"""
SELECT seq, user_id, upper(v) AS item FROM ({ACTIONS_SQL})
UNION ALL SELECT seq, user_id, score::VARCHAR AS item FROM ({SCORES_SQL})
"""

FEED_REJECTS_SQL = f"""
SELECT seq, feed, line, CASE WHEN len(f) < 2 THEN 'fields' ELSE 'number' END AS reason
FROM ({FEED_FIELDS_SQL})
WHERE len(f) < 2 OR (feed = 'scores' AND score IS NULL) OR (feed = 'amounts' AND amount IS NULL)
"""


def session_length_profile(spark, base_dir):
    """Per day of their first line, how many user sessions have each length, in lines and in
    whole minutes."""
    found = user_sessions(spark, base_dir).select(
        utc_date("session_start").alias("day"), "lines",
        F.floor((F.unix_micros("session_end") - F.unix_micros("session_start") - 300_000_000) / 60_000_000).alias("minutes"))
    lengths = F.explode(F.create_map(F.lit("lines"), F.col("lines"), F.lit("minutes"), F.col("minutes")))
    return (found.select("day", lengths.alias("measure", "length"))
            .groupBy("day", "measure", "length").agg(F.count(F.lit(1)).alias("sessions")))


SESSION_LENGTHS_SQL = f"""
WITH s AS (SELECT CAST(session_start AS DATE) AS day, lines,
                  CAST(floor((epoch_us(session_end) - epoch_us(session_start) - 300000000) / 60000000) AS BIGINT) AS minutes
           FROM ({ACTION_SESSIONS_SQL.strip().rstrip(';')}))
SELECT day, 'lines' AS measure, lines AS length, count(*) AS sessions FROM s GROUP BY ALL
UNION ALL SELECT day, 'minutes', minutes, count(*) FROM s GROUP BY ALL
"""

FUNNEL_SQL = f"""
WITH a AS (SELECT received_at::DATE AS day, user_id, (received_at, seq) AS place, lower(trim(v)) AS action FROM ({ACTIONS_SQL})),
s0 AS (SELECT DISTINCT day, user_id FROM a),
s1 AS (SELECT day, user_id, min(place) AS place FROM a WHERE action = 'view' GROUP BY ALL),
s2 AS (SELECT day, user_id, min(a.place) AS place FROM a JOIN s1 USING (day, user_id) WHERE action = 'add' AND a.place > s1.place GROUP BY ALL),
s3 AS (SELECT day, user_id, min(a.place) AS place FROM a JOIN s2 USING (day, user_id) WHERE action = 'buy' AND a.place > s2.place GROUP BY ALL),
s4 AS (SELECT day, user_id, min(a.place) AS place FROM a JOIN s3 USING (day, user_id) WHERE action = 'checkout' AND a.place > s3.place GROUP BY ALL),
n AS (SELECT day, 0 AS step, count(*) AS users FROM s0 GROUP BY day UNION ALL SELECT day, 1, count(*) FROM s1 GROUP BY day
      UNION ALL SELECT day, 2, count(*) FROM s2 GROUP BY day UNION ALL SELECT day, 3, count(*) FROM s3 GROUP BY day
      UNION ALL SELECT day, 4, count(*) FROM s4 GROUP BY day),
grid AS (SELECT day, step, coalesce(users, 0) AS users FROM (SELECT DISTINCT day FROM s0) CROSS JOIN (SELECT unnest(range(5))::INTEGER AS step) LEFT JOIN n USING (day, step))
SELECT b.day, b.step, ['view', 'add', 'buy', 'checkout'][b.step] AS action, b.users, CASE WHEN p.users > 0 THEN b.users / p.users END AS rate
FROM grid b JOIN grid p ON b.day = p.day AND b.step = p.step + 1
"""
