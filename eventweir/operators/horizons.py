"""Simulate watermark-based streaming deduplication on historical data."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import MICROS_PER_HOUR, parse_instant, utc_midnight
from eventweir.operators.curation import with_id
from eventweir.schemas import BIGINT, DATE, struct
from eventweir.sources.tables import create_literal_df


def arrival_time() -> Column:
    """Return the ingestion time, or the start of the run date if unparseable or too far ahead.

    A single far-future timestamp would otherwise advance the watermark and make all later rows late.
    """
    ingested_ts = parse_instant("ingested_at")
    is_plausible = ingested_ts < utc_midnight(F.date_add("run_dt", 2))
    return F.when(is_plausible, ingested_ts).otherwise(utc_midnight("run_dt"))


def evaluate_dedup_horizons(raw: DataFrame, horizon_hours: Sequence[int]) -> DataFrame:
    """Count duplicated ids by outcome for each horizon, treating each run date as a micro-batch.

    The watermark is the latest arrival time of earlier run dates minus the horizon. An id is
    accepted twice if an on-time duplicate arrives after its state is evicted. Otherwise it is late
    if any of its rows is at or behind the watermark (such as a redelivery with its original
    timestamp), and caught if none is.
    """
    arrivals = with_id(raw).select(
        "event_id", "run_dt", F.unix_micros(arrival_time()).alias("at")
    )
    horizon_micros = F.col("horizon_hours").cast("bigint") * MICROS_PER_HOUR

    def get_watermark(batch: Column) -> Column:
        return F.greatest(batch["clock"] - horizon_micros, F.lit(0))

    on_time_batches = F.filter(
        "days", lambda batch: batch["newest"] > get_watermark(batch)
    )
    first_batch = F.get(on_time_batches, 0)
    last_batch = F.try_element_at(on_time_batches, F.lit(-1))
    is_accepted_twice = (
        get_watermark(last_batch) >= first_batch["newest"] + horizon_micros
    ).eqNullSafe(True)
    is_late = F.exists("days", lambda batch: batch["oldest"] <= get_watermark(batch))
    # Each id has at most one entry per run date, which bounds the size of the collected array.
    batches = F.sort_array(
        F.collect_list(F.struct("run_dt", "clock", "oldest", "newest"))
    )
    return (
        arrivals.join(F.broadcast(_get_prior_max_arrivals(arrivals)), "run_dt")
        .groupBy("event_id", "run_dt", "clock")
        .agg(
            F.count("*").alias("rows"),
            F.min("at").alias("oldest"),
            F.max("at").alias("newest"),
        )
        .groupBy("event_id")
        .agg(F.sum("rows").alias("copies"), batches.alias("days"))
        .filter(F.col("copies") > 1)
        .withColumn("horizon_hours", F.explode(F.lit(list(horizon_hours))))
        .groupBy("horizon_hours")
        .agg(
            F.count_if(~is_accepted_twice & ~is_late).alias("caught_ids"),
            F.count_if(is_accepted_twice).alias("accepted_twice_ids"),
            F.count_if(is_late & ~is_accepted_twice).alias("late_ids"),
            (F.count_if(~is_accepted_twice & ~is_late) / F.count("*")).alias(
                "caught_share"
            ),
        )
    )


def _get_prior_max_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return one row per run date, with the latest arrival time of all earlier dates as `clock`."""
    daily_maxima = sorted(arrivals.groupBy("run_dt").agg(F.max("at")).collect())
    prior_maxima = accumulate(
        (max_arrival for _, max_arrival in daily_maxima), max, initial=0
    )
    records = [
        {"run_dt": run_dt, "clock": prior_max}
        for (run_dt, _), prior_max in zip(daily_maxima, prior_maxima)
    ]
    return create_literal_df(
        arrivals.sparkSession, records, struct(run_dt=DATE, clock=BIGINT)
    )
