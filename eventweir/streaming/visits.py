"""Incremental sessionization of a stream into user visits, without dropping late rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.columns import salt_bucket
from eventweir.functions.times import utc_date
from eventweir.operators import visits
from eventweir.operators.engagement import get_events_with_valid_timestamp
from eventweir.operators.skew import join_lookup_table
from eventweir.schemas import BIGINT, DATE, TIMESTAMP, STRING, extend_schema, struct
from eventweir.scratch import eager_checkpoint
from eventweir.streaming.batch_log import BatchIndex, BatchLog
from eventweir.streaming.job import StreamJob

_NUM_WRITERS = 8
_EVENT_SCHEMA = struct(user_id=BIGINT, event_id=STRING, event_ts=TIMESTAMP, day=DATE)
_VISIT_SCHEMA = struct(
    user_id=BIGINT, first_ts=TIMESTAMP, last_ts=TIMESTAMP, event_count=BIGINT
)
_VISIT_KEY = ["user_id", "first_ts"]


class UserVisits(StreamJob):
    """Maintains a table of visits, including those still open.

    Spark's session windows either drop late rows or rewrite all sessions in each batch, and would
    hold every event id of an unbounded bot session in one state row. This job instead logs event
    ids and visit changes with their days. Each batch recomputes only the affected visits and reads
    only the batches covering their days. It never reads later batches, so it is safe to replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_micros: int = visits.DEFAULT_GAP_MICROS,
    ):
        super().__init__(spark, folder)
        self.gap_micros = gap_micros
        self._sightings = BatchLog(spark, f"{folder}/sightings", _EVENT_SCHEMA)
        self._changes = BatchLog(
            spark, f"{folder}/visits", extend_schema(_VISIT_SCHEMA, day=DATE)
        )
        self._days = BatchIndex(spark, f"{folder}/day_index", "day", DATE)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("user_id", "event_id", "ts").writeStream.foreachBatch(
            self.apply
        )

    def result(self) -> DataFrame:
        return _get_current_visits(self._changes.read())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = get_events_with_valid_timestamp(batch_df).withColumn(
            "day", utc_date("event_ts")
        )
        self._sightings.write(batch_id, _rebalance_by_day(events_df, "event_id"))
        new_spans_df = eager_checkpoint(
            visits.compute_bucket_spans(
                self._sightings.read([batch_id]), self.gap_micros
            )
        )
        nearby_changes_df = self._during(
            self._changes,
            _explode_by_day(new_spans_df, self.gap_micros),
            before=batch_id,
        )
        affected_df = eager_checkpoint(
            self._touched_spans(new_spans_df, _get_current_visits(nearby_changes_df))
        )

        history_df = self._during(
            self._sightings, _explode_by_day(affected_df), before=batch_id
        )
        user_history_df = join_lookup_table(
            history_df, new_spans_df.select("user_id").distinct(), ["user_id"], "semi"
        )
        combined_df = user_history_df.unionByName(self._sightings.read([batch_id]))
        visit_keys_df = affected_df.select(
            "user_id", F.col("visit_start").alias("first_ts")
        )
        # Discard counts for unaffected visits, which may extend beyond the days that were read.
        recomputed_df = visits.sessionize_events(combined_df, self.gap_micros).join(
            visit_keys_df, _VISIT_KEY, "semi"
        )
        # Write a tombstone (event_count = 0) for each stored visit merged into an earlier one.
        superseded_df = affected_df.filter(
            ~F.col("is_new") & (F.col("first_ts") > F.col("visit_start"))
        )
        tombstones_df = superseded_df.select(
            *_VISIT_SCHEMA.names[:3], F.lit(0).alias("event_count")
        )
        self._changes.write(
            batch_id,
            _rebalance_by_day(
                _explode_by_day(recomputed_df.unionByName(tombstones_df)), "user_id"
            ),
        )
        self._days.note(batch_id, self._changes.read([batch_id]))

    def _touched_spans(
        self, new_spans_df: DataFrame, stored_visits_df: DataFrame
    ) -> DataFrame:
        """Return new spans and the stored visits they merge with, with updated `visit_start`."""
        user_visits_df = stored_visits_df.join(
            new_spans_df.select("user_id").distinct(), "user_id"
        ).drop("event_count")
        spans_df = new_spans_df.withColumn("is_new", F.lit(True)).unionByName(
            user_visits_df.withColumn("is_new", F.lit(False))
        )
        has_new_span = F.max("is_new").over(
            Window.partitionBy("user_id", "visit_start")
        )
        merged_df = visits.fuse(spans_df, self.gap_micros)
        return merged_df.withColumn("has_news", has_new_span).filter("has_news")

    def _during(self, log: BatchLog, spans_df: DataFrame, before: int) -> DataFrame:
        """Read rows logged for the days in `spans_df` by batches with an id less than `before`."""
        # The collect is bounded by the number of days, and the list enables row group pruning.
        days = [row.day for row in spans_df.select("day").distinct().collect()]
        return log.read(self._days.sharing(before, spans_df)).filter(
            F.col("day").isin(days)
        )


def _get_current_visits(changes_df: DataFrame) -> DataFrame:
    """Return the latest version of each visit, excluding tombstones.

    Visits only grow, so the latest change is logged under every day the visit has ever covered.
    """
    latest = F.max_by(F.struct("last_ts", "event_count"), "batch_id").alias("latest")
    latest_df = (
        changes_df.groupBy(*_VISIT_KEY).agg(latest).select(*_VISIT_KEY, "latest.*")
    )
    return latest_df.filter(F.col("event_count") > 0)


def _explode_by_day(spans_df: DataFrame, margin_micros: int = 0) -> DataFrame:
    """Explode each span into one row per `day` it covers, padding both ends by `margin_micros`."""

    def to_epoch_day(ts_col: str, offset_micros: int) -> Column:
        return F.unix_date(
            utc_date(F.timestamp_micros(F.unix_micros(ts_col) + offset_micros))
        )

    days = F.sequence(
        to_epoch_day("first_ts", -margin_micros), to_epoch_day("last_ts", margin_micros)
    )
    return spans_df.withColumn(
        "day", F.explode(F.transform(days, F.date_from_unix_date))
    )


def _rebalance_by_day(df: DataFrame, salt_col: str) -> DataFrame:
    salted_df = df.withColumn("writer", salt_bucket(_NUM_WRITERS, [salt_col]))
    return salted_df.hint("rebalance", "day", "writer").sortWithinPartitions("day")
