"""Declarative data-quality checks, evaluated together in a single pass.

A `Suite` aggregates in two stages: per key, then per group of keys. The first stage uses the same
grouping as curation, so a job can compute its checks in the deduplication shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import (
    concat_matching_labels,
    is_not_in,
    explode_records,
)
from eventweir.operators.skew import (
    SALT_COL,
    SALT_BUCKETS_COL,
    find_hot_keys,
    salt_hot_keys,
)
from eventweir.schemas import EVENT_TYPES

MAX_DROP_PCT = 5.0


def dropped_count(input_rows: Column, curated_rows: Column) -> Column:
    return F.greatest(input_rows - curated_rows, F.lit(0))


def drop_pct(input_rows: Column, curated_rows: Column) -> Column:
    """Return the percentage of rows dropped by curation, or null for empty input."""
    return F.when(
        input_rows > 0, 100.0 * dropped_count(input_rows, curated_rows) / input_rows
    )


def drop_rate_passes(
    input_rows: Column, curated_rows: Column, max_pct: Column | float
) -> Column:
    """Return whether the input is non-empty and at most `max_pct` percent of it was dropped.

    Avoids division so that a drop rate exactly at the threshold cannot fail due to rounding.
    """
    threshold = F.lit(max_pct).cast("double") * input_rows
    return (input_rows > 0) & (
        100.0 * dropped_count(input_rows, curated_rows) <= threshold
    )


@dataclass(frozen=True)
class Check(ABC):
    """A named check on the output of `Suite.totals`. By default, passes if `bad_count` is 0."""

    name: str

    @abstractmethod
    def bad_count(self) -> Column:
        """Return the number of rows that fail the check."""

    @abstractmethod
    def details(self, key: str | None) -> Column:
        """Return a message reporting the observed metric."""

    def observed(self) -> Column:
        return self.bad_count().cast("double")

    def passed(self) -> Column:
        return self.bad_count() == 0


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    @property
    def tally(self) -> str:
        return f"_failing_{self.name}"

    def bad_count(self) -> Column:
        return F.col(self.tally)


@dataclass(frozen=True)
class NotNull(RowCheck):
    column: str

    def offends(self) -> Column:
        return F.col(self.column).isNull()

    def details(self, key: str | None) -> Column:
        return _format_message(f"{self.column}: null_count=", self.bad_count())


@dataclass(frozen=True)
class AllowedValues(RowCheck):
    """Check that a column contains only allowed values. Nulls are handled by `NotNull`."""

    column: str
    allowed: tuple

    def offends(self) -> Column:
        return is_not_in(self.column, self.allowed)

    def details(self, key: str | None) -> Column:
        allowed_suffix = f", allowed={list(self.allowed)}"
        return _format_message(
            f"{self.column}: bad_values_count=", self.bad_count(), allowed_suffix
        )


@dataclass(frozen=True)
class SqlCondition(RowCheck):
    """Check that a SQL condition is true or null, like a CHECK constraint."""

    condition: str

    def offends(self) -> Column:
        return F.expr(self.condition).eqNullSafe(False)

    def details(self, key: str | None) -> Column:
        return _format_message(
            "violation_count=", self.bad_count(), f", condition: {self.condition}"
        )


@dataclass(frozen=True)
class NoDuplicates(Check):
    """Check that the suite's key is unique. Nulls are equal, so three count as two duplicates."""

    def bad_count(self) -> Column:
        return F.col("input_rows") - F.col("_keys")

    def details(self, key: str | None) -> Column:
        return _format_message(f"{key}: duplicate_count=", self.bad_count())


@dataclass(frozen=True)
class DropRate(Check):
    """Check that dropping null and duplicate keys removes at most `max_pct` percent of rows.

    Fails on empty input.
    """

    max_pct: float = MAX_DROP_PCT

    def bad_count(self) -> Column:
        return dropped_count(F.col("input_rows"), F.col("curated_rows"))

    def observed(self) -> Column:
        return drop_pct(F.col("input_rows"), F.col("curated_rows"))

    def passed(self) -> Column:
        return drop_rate_passes(
            F.col("input_rows"), F.col("curated_rows"), self.max_pct
        )

    def details(self, key: str | None) -> Column:
        message = F.format_string(
            f"drop_pct=%.2f (threshold={self.max_pct:.2f})", self.observed()
        )
        return F.when(F.col("input_rows") > 0, message).otherwise(
            "input_rows=0 (unexpected)"
        )


@dataclass(frozen=True)
class Suite:
    """A collection of checks in reporting order. `key` is the expected unique key column."""

    checks: tuple[Check, ...]
    key: str | None = None

    def __post_init__(self) -> None:
        names = [check.name for check in self.checks]
        if (
            not names
            or len(set(names)) < len(names)
            or not all(map(str.isidentifier, names))
        ):
            raise ValueError(
                f"a suite needs checks with distinct, plain names, not {names}"
            )
        if self.key is None and len(self._row_checks) < len(self.checks):
            raise ValueError(
                "duplicate and drop-rate checks need the suite to have a key"
            )

    def __getitem__(self, name: str) -> Check:
        return {check.name: check for check in self.checks}[name]

    def without(self, *names: str) -> "Suite":
        return Suite(
            tuple(check for check in self.checks if check.name not in names), self.key
        )

    def replacing(self, new_check: Check) -> "Suite":
        """Return a copy with `new_check` replacing the check of that name, or appended if new."""
        checks_by_name = {check.name: check for check in (*self.checks, new_check)}
        return Suite(tuple(checks_by_name.values()), self.key)

    def run(
        self, df: DataFrame, by: Sequence[str] = (), curated_rows: int | None = None
    ) -> DataFrame:
        """Run the checks on `df`, optionally per `by` group. Failures are reported, not raised.

        Pass `curated_rows` if curation drops more than just null and duplicate keys.
        """
        totals = self.count(df, by)
        if curated_rows is not None:
            totals = totals.withColumn(
                "curated_rows", F.lit(curated_rows).cast("bigint")
            )
        return self.verdicts(totals)

    def count(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate `df` per key and return the `totals` for each group."""
        agg_exprs = [expr.alias(name) for name, expr in self.tallies().items()]
        return self.totals(
            df.groupBy(*filter(None, [self.key]), *by).agg(*agg_exprs), by
        )

    def tallies(self) -> dict[str, Column]:
        """Return the per-key aggregate expressions by output column name."""
        failure_counts = {
            check.tally: F.count_if(check.offends()) for check in self._row_checks
        }
        return {"_copies": F.count("*"), **failure_counts}

    def totals(self, key_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the per-key counts for each group and add `input_rows` and `curated_rows`."""
        input_rows = F.zeroifnull(F.sum("_copies"))
        return key_counts.groupBy(*by).agg(
            input_rows.alias("input_rows"),
            (F.count(self.key) if self.key else input_rows).alias("curated_rows"),
            F.count("*").alias("_keys"),
            *[
                F.zeroifnull(F.sum(check.tally)).alias(check.tally)
                for check in self._row_checks
            ],
        )

    def verdicts(self, totals: DataFrame) -> DataFrame:
        """Return one result row per check for each row of `totals`."""
        records = [
            {
                "check_no": F.lit(check_no),
                "check_name": F.lit(check.name),
                "passed": check.passed(),
                "bad_count": check.bad_count(),
                "observed": check.observed(),
                "details": check.details(self.key),
            }
            for check_no, check in enumerate(self.checks, start=1)
        ]
        public_cols = [name for name in totals.columns if not name.startswith("_")]
        return totals.select(*public_cols, explode_records(records))

    def flag(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add `failed_checks`, listing the checks each row fails (an empty string if none).

        All rows that share a non-null key within a group fail `NoDuplicates`. Hot keys are already
        known to be duplicated, so their rows need not be shuffled to the same partition.
        """
        salted_df, is_duplicate = df, F.lit(False)
        if any(isinstance(check, NoDuplicates) for check in self.checks):
            keys = [self.key, *by]
            salted_df = salt_hot_keys(
                df, find_hot_keys(df, keys), keys, spread_by=df.columns
            )
            rows_per_key = F.count("*").over(Window.partitionBy(*keys, SALT_COL))
            is_duplicate = F.col(self.key).isNotNull() & (
                (F.col(SALT_BUCKETS_COL) > 1) | (rows_per_key > 1)
            )
        failure_conditions = {
            check.name: check.offends() if isinstance(check, RowCheck) else is_duplicate
            for check in self.checks
            if isinstance(check, RowCheck | NoDuplicates)
        }
        return salted_df.select(
            *df.columns,
            concat_matching_labels(failure_conditions).alias("failed_checks"),
        )

    @property
    def _row_checks(self) -> list[RowCheck]:
        return [check for check in self.checks if isinstance(check, RowCheck)]


def _format_message(prefix: str, count: Column, suffix: str = "") -> Column:
    return F.concat(F.lit(prefix), count.cast("string"), F.lit(suffix))


DROP_RATE_CHECK = "drop_rate_guardrail"

# Standard checks for a batch of events. Results are stored under these check names.
EVENT_SUITE = Suite(
    (
        NotNull("non_null_user_id", "user_id"),
        NotNull("non_null_event_id", "event_id"),
        AllowedValues("allowed_event_type", "event_type", EVENT_TYPES),
        NoDuplicates("no_duplicate_event_id"),
        DropRate(DROP_RATE_CHECK),
    ),
    key="event_id",
)

# Cross-field consistency checks for typed events.
CONSISTENCY_SUITE = Suite(
    (
        SqlCondition("ingested_after_event", "ingested_ts >= event_ts"),
        SqlCondition("dated_before_delivery", "dt <= date_add(run_dt, 1)"),
        SqlCondition(
            "session_of_own_user", "startswith(session_id, concat(user_id, '-'))"
        ),
    )
)
