"""User and community engagement reports."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import engagement, visits
from eventweir.plans import sql_fragments as sql
from eventweir.sources.tables import load

_USER_EVENTS = (
    f"(SELECT * FROM {sql.TYPED} WHERE event_id IS NOT NULL AND user_id IS NOT NULL)"
)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, rolling seven-day and new active users."""
    return engagement.active_users(load(spark, data_dir, "raw_events"))


ACTIVE_USERS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT user_id, dt, min(dt) OVER (PARTITION BY user_id) AS first_dt
    FROM {_USER_EVENTS} WHERE dt IS NOT NULL
)
SELECT dates.dt, count(*) FILTER (seen.dt = dates.dt) AS daily_users,
       count(DISTINCT user_id) AS weekly_users,
       count(*) FILTER (first_dt = dates.dt) AS new_users
FROM (SELECT DISTINCT dt FROM seen) dates JOIN seen ON seen.dt BETWEEN dates.dt - 6 AND dates.dt
GROUP BY dates.dt
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client session's time range, event count and community count."""
    return engagement.session_summary(load(spark, data_dir, "raw_events"))


SESSION_SUMMARY_SQL = f"""
SELECT user_id, session_id, event_ts::DATE AS session_date, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, count(DISTINCT event_id) AS event_count,
       count(DISTINCT subreddit) AS community_count,
       count(*) FILTER (event_type = 'signup') > 0 AS signed_up
FROM {_USER_EVENTS} WHERE session_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits in batch, using a 30-minute inactivity gap."""
    return visits.sessionize_events(
        engagement.get_events_with_valid_timestamp(load(spark, data_dir, "raw_events"))
    )


USER_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                                  + INTERVAL 30 MINUTE, true) AS opens
    FROM {_USER_EVENTS} WHERE event_ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM marked
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(DISTINCT event_id) AS event_count
FROM numbered GROUP BY user_id, visit
"""


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten communities by event count for each event date."""
    return engagement.top_communities(load(spark, data_dir, "raw_events"))


TOP_COMMUNITIES_SQL = f"""
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY event_count DESC, subreddit))::INT AS place,
       subreddit, event_count, user_count
FROM (SELECT dt, subreddit, count(DISTINCT event_id) AS event_count,
             count(DISTINCT user_id) AS user_count
      FROM {sql.TYPED} WHERE event_id IS NOT NULL AND subreddit IS NOT NULL AND dt IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
"""


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the view, click and signup funnel, by first view date.

    Each step must occur strictly after the previous one. The conversion window is unbounded.
    """
    return engagement.signup_funnel(load(spark, data_dir, "raw_events"))


SIGNUP_FUNNEL_SQL = f"""
WITH steps AS (SELECT user_id, event_type, event_ts FROM {_USER_EVENTS} WHERE event_ts IS NOT NULL),
viewers AS (
    SELECT user_id, min(event_ts) AS view_ts FROM steps WHERE event_type = 'view' GROUP BY ALL
), clickers AS (
    SELECT user_id, min(event_ts) AS click_ts FROM steps JOIN viewers USING (user_id)
    WHERE event_type = 'click' AND event_ts > view_ts GROUP BY ALL
), joiners AS (
    SELECT user_id, min(event_ts) AS signup_ts FROM steps JOIN clickers USING (user_id)
    WHERE event_type = 'signup' AND event_ts > click_ts GROUP BY ALL
)
SELECT view_ts::DATE AS first_view_date, count(*) AS viewed, count(click_ts) AS clicked,
       count(signup_ts) AS signed_up
FROM viewers LEFT JOIN clickers USING (user_id) LEFT JOIN joiners USING (user_id) GROUP BY ALL
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort in subsequent weeks.

    A user's cohort is the week of their first event, identified by that week's Monday.
    """
    return engagement.weekly_retention(load(spark, data_dir, "raw_events"))


WEEKLY_RETENTION_SQL = f"""
WITH seen AS (
    SELECT user_id, date_trunc('week', dt)::DATE AS monday FROM {_USER_EVENTS} WHERE dt IS NOT NULL
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, min(monday) AS cohort_week FROM seen GROUP BY ALL)
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       count(DISTINCT user_id) / cohort_users AS retention
FROM seen JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_since, cohort_users
"""
