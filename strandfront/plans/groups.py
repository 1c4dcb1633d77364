"""Skew handling: measure group sizes before assigning any group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr

from strandfront.plans.limits import TASK_ROWS, ConfigLimit
from strandfront.plans.lineage import (
    with_join_hint,
    broadcast_if_small,
    checkpoint,
    store,
)
from strandfront.plans.sizes import TableSize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Grouping keys, along with the groups known to exceed ``limit`` rows.

    ``oversized`` lists those groups with their row count in ``_rows``, or is None if there are none. The
    counts are treated as upper bounds, so one measurement is valid for any subset of the rows and can be
    passed between operators in place of the column names.
    """

    keys: tuple[str, ...]
    limit: int
    oversized: DataFrame | None = None
    listing: TableSize = TableSize(0, 0)

    @classmethod
    def of(cls, df: DataFrame, by: Grouping, limit: ConfigLimit = TASK_ROWS) -> Groups:
        """Measure the groups of ``df``, reusing ``by`` if it was already measured at the same or a lower limit."""
        max_rows = limit(df.sparkSession)
        if isinstance(by, Groups) and by.limit <= max_rows:
            return by.relaxed(max_rows)
        return cls.measure(df, grouping_keys(by), max_rows)

    @classmethod
    def among(cls, df: DataFrame, row_count: int, keys: Sequence[str]) -> Groups:
        """Like ``of``, but skip measuring if the known ``row_count`` shows that all of ``df`` fits in one task."""
        max_rows = TASK_ROWS(df.sparkSession)
        return (
            cls(tuple(keys), max_rows)
            if row_count <= max_rows
            else cls.measure(df, keys, max_rows)
        )

    @classmethod
    def bounded(cls, keys: Sequence[str]) -> Groups:
        """Declare that every group fits in one task for any operation, so sizes are never measured."""
        return cls(tuple(keys), 0)

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], limit: int, cost_expr: str = "1"
    ) -> Groups:
        """Count rows per group in one pass. A group is oversized if its sum of SQL ``cost_expr`` exceeds ``limit``."""
        if not keys:
            raise ValueError(
                "name a grouping column; a constant one makes all rows one group"
            )
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        sizes_df = checkpoint(
            df.groupBy(*keys)
            .agg(expr("count(*) AS _rows"), expr(f"sum({cost_expr}) AS _cost"))
            .filter(
                f"IF({has_null_key}, raise_error('grouping columns must not be null'), _cost > {limit})"
            )
            .drop("_cost")
        )
        return cls._listing(keys, limit, sizes_df)

    @classmethod
    def _listing(cls, keys: Sequence[str], limit: int, sizes_df: DataFrame) -> Groups:
        return (
            cls(tuple(keys), limit)
            if sizes_df.isEmpty()
            else cls(tuple(keys), limit, sizes_df, TableSize.of(sizes_df))
        )

    def within(self, *columns: str) -> Groups:
        """Add ``columns`` to the grouping keys, assuming each subgroup is as large as its parent group."""
        return replace(self, keys=(*self.keys, *columns))

    def remeasured(self, df: DataFrame) -> Groups:
        """Measure group sizes again on the subset ``df``. Skipped if no group was oversized."""
        return (
            self
            if self.oversized is None
            else Groups.measure(df, self.keys, self.limit)
        )

    def relaxed(self, limit: int) -> Groups:
        """Apply a higher limit to the existing measurement."""
        if self.oversized is None or limit == self.limit:
            return self
        return self._listing(
            self.keys, limit, self.oversized.filter(f"_rows > {limit}")
        )

    def sized(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` with the row counts of the oversized groups."""
        return df.join(
            with_join_hint(self.oversized, self.listing),
            self.oversized.columns[:-1],
            how,
        )

    def small(self, df: DataFrame) -> DataFrame:
        """Return the rows of the groups that fit in one task."""
        return (
            df
            if self.oversized is None
            else self.sized(df, "left_anti").select(*df.columns)
        )

    def large(self, df: DataFrame) -> DataFrame:
        """Return the rows of the oversized groups."""
        if self.oversized is None:
            return df.limit(0)
        return self.sized(df, "left_semi").select(*df.columns)

    def split(
        self, df: DataFrame, small_fn: Transform, large_fn: Transform
    ) -> DataFrame:
        """Apply ``small_fn`` to groups that fit in one task and ``large_fn`` to the rest, then union the results."""
        if self.oversized is None:
            return small_fn(df)
        return small_fn(self.small(df)).unionByName(large_fn(self.large(df)))

    def pin(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive ``df`` if there are oversized groups, whose plans read it multiple times."""
        return df if self.oversized is None else checkpoint(df)

    def salted(
        self, df: DataFrame, salt: str, bucket_size: ConfigLimit | None = None
    ) -> DataFrame:
        """Split each group into buckets of about ``bucket_size`` rows (default ``limit``) by hashing ``salt``.

        Adds the group's bucket count as ``_parts`` and the row's bucket as ``_part``. Small groups get one bucket.
        """
        if self.oversized is None:
            return df.selectExpr("*", "1L AS _parts", "0L AS _part")
        num_buckets = f"coalesce(ceil(_rows / {bucket_size(df.sparkSession) if bucket_size else self.limit}), 1)"
        return self.sized(df, "left").selectExpr(
            *df.columns,
            f"{num_buckets} AS _parts",
            f"pmod(xxhash64({salt}), {num_buckets}) AS _part",
        )

    def with_totals(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Add group-level aggregates to each row, using a window if all groups are small and a join otherwise."""
        if self.oversized is None:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr(sql).over(window) for name, sql in aggregates.items()}
            )
        totals_df = df.groupBy(*self.keys).agg(
            *(expr(sql).alias(name) for name, sql in aggregates.items())
        )
        return join_group_summary(df, totals_df, self).select(*df.columns, *aggregates)


Grouping = Groups | Sequence[str]


def grouping_keys(by: Grouping) -> list[str]:
    """Return the names of the grouping columns."""
    if isinstance(by, str):
        return [by]
    return list(by.keys if isinstance(by, Groups) else by)


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Grouping, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a per-group summary without sending a skewed group to a single task.

    The summary is materialized and measured first, then broadcast if it is small enough. Otherwise only the
    summary rows for oversized groups are broadcast, and the remaining groups use a sort-merge join.
    """
    keys = grouping_keys(by)
    summary_df = checkpoint(summary_df)
    if TableSize.of(summary_df).fits_broadcast(df.sparkSession):
        return df.join(broadcast(summary_df), keys, how)
    groups = Groups.of(df, by)
    return groups.split(
        df,
        lambda small_df: small_df.join(summary_df.hint("merge"), keys, how),
        lambda large_df: large_df.join(
            broadcast_if_small(groups.large(summary_df)), keys, how
        ),
    )


def shrink_groups(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    prune: Callable[[DataFrame, Groups], DataFrame],
    cost_expr: str = "1",
) -> DataFrame:
    """Repeatedly remove rows from oversized groups with ``prune`` until no group's total cost exceeds ``limit``."""
    while True:
        df = store(df)
        groups = Groups.measure(df, keys, limit, cost_expr)
        if groups.oversized is None:
            return df
        df = groups.small(df).unionByName(prune(groups.large(df), groups))
