"""Temporal queries: sessions, reciprocated adds, bursts, trailing activity, audiences and friendship periods."""

from pyspark.sql import DataFrame, SparkSession

from kindred.operators import activity
from kindred.operators.audiences import count_post_audiences
from kindred.operators.graph.history import build_reciprocal_periods
from kindred.queries import sql
from kindred.sources.events import validate_friend_events
from kindred.sources.tables import read_table


def user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's friend events with a 30-minute inactivity gap."""
    return activity.sessionize_events(read_table(spark, sf_dir, "friend_events"))


USER_SESSIONS_SQL = f"""
    WITH {sql.USABLE_FRIEND_EVENTS},
    marked AS (
        SELECT *, coalesce(event_ts > lag(event_ts) OVER own + INTERVAL 30 MINUTES, true) AS opens
        FROM usable WINDOW own AS (PARTITION BY user_id ORDER BY event_ts)),
    numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM marked)
    SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
           count(*) FILTER (action = 'add') AS n_adds, count(*) FILTER (action = 'remove') AS n_removes
    FROM numbered GROUP BY user_id, session"""


def returned_adds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each friend add as reciprocated within seven days, a reply to an earlier add, expired or pending."""
    return activity.track_reciprocated_adds(read_table(spark, sf_dir, "friend_events"))


RETURNED_ADDS_SQL = f"""
    WITH {sql.USABLE_FRIEND_EVENTS}, adds AS (FROM usable WHERE action = 'add' AND friend_id != user_id),
    met AS (
        SELECT a.event_id, a.user_id, a.friend_id, a.event_ts, bool_or(b.event_ts < a.event_ts) AS is_reply,
               first(b.event_id ORDER BY b.event_ts, b.event_id) FILTER (b.event_ts >= a.event_ts) AS return_event_id
        FROM adds a LEFT JOIN adds b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
             AND b.event_ts BETWEEN a.event_ts - INTERVAL 168 HOURS AND a.event_ts + INTERVAL 168 HOURS
        GROUP BY ALL)
    SELECT event_id, user_id, friend_id, return_event_id,
           CASE WHEN return_event_id IS NOT NULL THEN 'returned' WHEN is_reply THEN 'reply'
                WHEN (SELECT max(received_ts) FROM friend_events) > event_ts + INTERVAL 168 HOURS THEN 'expired'
                ELSE 'pending' END AS status
    FROM met"""


def add_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect bursts of friend adds in the stored event log, a pattern typical of spam accounts."""
    return activity.detect_add_bursts(read_table(spark, sf_dir, "friend_events"))


ADD_BURSTS_SQL = """
    WITH adds AS (
        SELECT DISTINCT event_id, user_id, epoch_us(received_ts) AS t
        FROM friend_events WHERE action = 'add' AND friend_id != user_id),
    marked AS (
        SELECT *, row_number() OVER own AS place, coalesce(t - lag(t) OVER own > 72 * 3.6e9, true) AS opens
        FROM adds WINDOW own AS (PARTITION BY user_id ORDER BY t, event_id)),
    runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY place) AS run FROM marked)
    SELECT a.event_id, a.user_id, sum(pow(0.5, (a.t - b.t) / (6 * 3.6e9))) AS level
    FROM runs a JOIN runs b ON a.user_id = b.user_id AND a.run = b.run AND b.place <= a.place
    GROUP BY a.event_id, a.user_id HAVING level >= 3"""


def trailing_link_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each event, count the adds and removes its user made and its friend received in the trailing seven days."""
    return activity.trailing_activity(read_table(spark, sf_dir, "friend_events"))


TRAILING_LINK_ACTIVITY_SQL = f"""
    WITH {sql.USABLE_FRIEND_EVENTS}
    SELECT event_id, user_id, friend_id,
           count(*) FILTER (action = 'add') OVER made AS adds_made,
           count(*) FILTER (action = 'remove') OVER made AS removes_made,
           count(*) FILTER (action = 'add') OVER received AS adds_received,
           count(*) FILTER (action = 'remove') OVER received AS removes_received
    FROM usable
    WINDOW made AS (PARTITION BY user_id ORDER BY event_ts RANGE INTERVAL 168 HOURS PRECEDING),
           received AS (PARTITION BY friend_id ORDER BY event_ts RANGE INTERVAL 168 HOURS PRECEDING)"""


def post_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users who listed a document's author as a friend as of each change to the document."""
    table_names = "friend_lists", "friend_events", "point_vectors", "point_events"
    return count_post_audiences(
        *(read_table(spark, sf_dir, name) for name in table_names)
    )


POST_AUDIENCE_SQL = f"""
    WITH {sql.GRAPH}, {sql.USABLE_FRIEND_EVENTS},
    posts AS (
        SELECT DISTINCT event_id, point_id, user_id AS author_id, event_ts
        FROM point_events LEFT JOIN point_vectors USING (point_id)),
    changes AS (FROM usable UNION ALL BY NAME SELECT user_id, friend_id, 'add' AS action FROM sets),
    deciding AS (
        SELECT p.event_id, c.action FROM posts p JOIN changes c ON c.friend_id = author_id AND c.user_id != author_id
        WHERE coalesce(c.event_ts < p.event_ts, true)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY p.event_id, c.user_id ORDER BY c.event_ts DESC NULLS LAST, c.event_id DESC)),
    listed AS (SELECT event_id, count(*) AS n FROM deciding WHERE action = 'add' GROUP BY event_id)
    SELECT event_id, point_id, author_id, if(author_id IS NULL OR event_ts IS NULL, NULL, coalesce(n, 0)) AS audience
    FROM posts LEFT JOIN listed USING (event_id)"""


def friendship_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals during which two users listed each other, for analyzing friendship lifecycles."""
    events = validate_friend_events(read_table(spark, sf_dir, "friend_events")).good
    return build_reciprocal_periods(read_table(spark, sf_dir, "friend_lists"), events)


FRIENDSHIP_PERIODS_SQL = f"""
    WITH {sql.GRAPH}, {sql.USABLE_FRIEND_EVENTS},
    changes AS (
        SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, event_ts AS since,
               arg_max(action = 'add', event_id) FILTER (user_id < friend_id) AS up,
               arg_max(action = 'add', event_id) FILTER (user_id > friend_id) AS down
        FROM (FROM usable UNION ALL BY NAME SELECT user_id, friend_id, 'add' AS action, 0 AS event_id FROM sets)
        GROUP BY ALL),
    states AS (
        SELECT *, (last_value(up IGNORE NULLS) OVER own AND last_value(down IGNORE NULLS) OVER own) IS TRUE AS mutual
        FROM changes WINDOW own AS (PARTITION BY user_a, user_b ORDER BY since NULLS FIRST)),
    turns AS (
        FROM states
        QUALIFY mutual != lag(mutual, 1, false) OVER (PARTITION BY user_a, user_b ORDER BY since NULLS FIRST))
    SELECT user_a, user_b, since, lead(since) OVER (PARTITION BY user_a, user_b ORDER BY since NULLS FIRST) AS until
    FROM turns QUALIFY mutual"""
