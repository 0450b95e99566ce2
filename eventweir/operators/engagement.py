"""User engagement metrics: activity, sessions, communities, the signup funnel and retention.

These use distinct counts, so duplicates have no effect and the input does not need curating.
Per-user windows run on one row per day or week, which bounds partition size even for bots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import pushdown_barrier
from eventweir.functions.times import parse_date, parse_instant, utc_date, week_start
from eventweir.operators.ranking import top_n_per_group
from eventweir.operators.skew import join_lookup_table
from eventweir.scratch import eager_checkpoint


def active_users(raw: DataFrame, window_days: int = 7) -> DataFrame:
    """Count daily, rolling (seven days by default) and new users for each day with activity.

    Each active day covers an interval up to the user's next active day or the end of the window.
    A user's intervals never overlap, so the sliding distinct count reduces to a sum.
    """
    user_window = Window.partitionBy("user_id").orderBy("dt")
    interval_days = F.least(
        F.datediff(F.lead("dt").over(user_window), "dt"), F.lit(window_days)
    )
    expanded_intervals = (
        _get_distinct_user_days(raw)
        .select(
            "dt",
            interval_days.alias("reach"),
            F.lag("dt").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("dt", "reach", "is_new")
        .agg(F.count("*").alias("users"))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
    )
    user_count = F.col("users")
    is_active_day = F.col("days_on") == 0
    return (
        expanded_intervals.groupBy(F.date_add("dt", F.col("days_on")).alias("dt"))
        .agg(
            F.sum(F.when(is_active_day, user_count).otherwise(0)).alias("daily_users"),
            F.sum(user_count).alias("weekly_users"),
            F.sum(
                F.when(is_active_day & F.col("is_new"), user_count).otherwise(0)
            ).alias("new_users"),
        )
        .filter(F.col("daily_users") > 0)
    )


def weekly_retention(raw: DataFrame) -> DataFrame:
    """Compute weekly retention by cohort, grouping users by their first active week."""
    user_weeks = (
        _get_distinct_user_days(raw)
        .select("user_id", week_start("dt").alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def session_summary(raw: DataFrame) -> DataFrame:
    """Summarize the time range, events and communities of each client session.

    Session ids are reused, so sessions are also grouped by UTC date.
    """
    return (
        get_events_with_valid_timestamp(raw.filter(F.isnotnull("session_id")))
        .groupBy("user_id", "session_id", utc_date("event_ts").alias("session_date"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct("subreddit").alias("community_count"),
            F.bool_or(F.col("event_type").eqNullSafe("signup")).alias("signed_up"),
        )
    )


def top_communities(raw: DataFrame, count: int = 10) -> DataFrame:
    """Return the top communities by event count for each day."""
    activity = (
        raw.filter(F.isnotnull("event_id") & F.isnotnull("subreddit"))
        .withColumn("dt", pushdown_barrier(parse_date("dt")))
        .filter(F.isnotnull("dt"))
        .groupBy("dt", "subreddit")
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    ranked = top_n_per_group(
        activity, ["dt"], count, F.desc("event_count"), "subreddit"
    )
    return ranked.select("dt", "place", "subreddit", "event_count", "user_count")


def signup_funnel(raw: DataFrame) -> DataFrame:
    """Count users who view, then click, then sign up, by the UTC date of their first view.

    A user's first view, last click and last signup resolve most cases. Clicks are read again only
    for users who may have converted, to check for one between the view and the signup.
    """
    event_type = F.col("event_type")
    event_ts = F.col("event_ts")
    first_view = F.col("first_view")
    last_signup = F.col("last_signup")
    funnel_events = get_events_with_valid_timestamp(
        raw.filter(event_type.isin("view", "click", "signup"))
    )
    users = eager_checkpoint(
        funnel_events.groupBy("user_id")
        .agg(
            F.min(F.when(event_type == "view", event_ts)).alias("first_view"),
            F.max(F.when(event_type == "click", event_ts)).alias("last_click"),
            F.max(F.when(event_type == "signup", event_ts)).alias("last_signup"),
        )
        .filter(first_view.isNotNull())
    )
    clicked = F.col("last_click") > first_view
    candidates = users.filter(clicked & (last_signup > first_view)).drop("last_click")
    converted_users = (
        join_lookup_table(
            funnel_events.filter(event_type == "click").select("user_id", event_ts),
            candidates,
            ["user_id"],
            "inner",
        )
        .filter((first_view < event_ts) & (event_ts < last_signup))
        .select("user_id", F.lit(True).alias("signed_up"))
        .distinct()
    )
    return (
        users.join(converted_users, "user_id", "left")
        .groupBy(utc_date(first_view).alias("first_view_date"))
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(clicked).alias("clicked"),
            F.count("signed_up").alias("signed_up"),
        )
    )


def get_events_with_valid_timestamp(raw: DataFrame) -> DataFrame:
    """Return rows with an event id, a user id and a valid `ts`, parsed into `event_ts`."""
    events = _filter_user_events(raw).withColumn(
        "event_ts", pushdown_barrier(parse_instant("ts"))
    )
    return events.filter(F.isnotnull("event_ts"))


def get_events_with_valid_date(raw: DataFrame) -> DataFrame:
    """Return rows with an event id, a user id and a valid `dt`, cast to a date."""
    events = _filter_user_events(raw).withColumn(
        "dt", pushdown_barrier(parse_date("dt"))
    )
    return events.filter(F.isnotnull("dt"))


def _filter_user_events(raw: DataFrame) -> DataFrame:
    return raw.filter(F.isnotnull("event_id") & F.isnotnull("user_id"))


def _get_distinct_user_days(raw: DataFrame) -> DataFrame:
    return get_events_with_valid_date(raw).select("user_id", "dt").distinct()
