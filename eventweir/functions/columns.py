"""Column helpers for sorting, salting and unpivoting."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_key(col_names: Sequence[str]) -> Column:
    """Build a struct of the given columns that sorts like ``ORDER BY ... NULLS LAST``.

    Taking its minimum selects a whole row and, unlike a ranking window, allows partial aggregation
    before the shuffle. Each column keeps its name as a struct field.
    """
    fields = ", ".join(
        f"isnull(`{name}`) AS `{name}_is_null`, `{name}`" for name in col_names
    )
    return F.expr(f"struct({fields})")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    return F.array_compact(labels)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or an empty string if none is."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode the records into one row each. All records must have the same column names."""
    structs = [
        F.struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `expr` in a generator to block predicate pushdown.

    Spark pushes a filter below a plain projection and then evaluates the expression in both. It
    cannot push a filter on a generator's output below that generator.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to an expensive `expr`, evaluated once even if a lambda in `body` uses it."""
    return F.transform(F.array(expr), lambda x: body(x))[0]


def salt_bucket(num_buckets: Column | int, hash_cols: Sequence[str] = ()) -> Column:
    """Compute a salt bucket by hashing the row's input partition ID and the given columns.

    Even identical rows can get different buckets if they are in different partitions. Unlike a
    random salt, it is deterministic, so retrying a lost task does not drop or duplicate rows.
    """
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_cols), F.lit(num_buckets)
    ).cast("int")


def any_null(col_names: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, col_names))


def is_not_in(col_name: str, allowed_values: Sequence[object]) -> Column:
    """Check whether the column's value is outside `allowed_values`. Nulls evaluate to false."""
    value = F.col(col_name)
    return value.isNotNull() & ~value.isin(
        [item for item in allowed_values if item is not None]
    )
