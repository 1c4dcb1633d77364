"""Summary statistics for samples of any size. A sample is a group of rows with a finite ``value``.

The exact statistics scan their input several times, so they take the output of ``value_counts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.plans.groups import Grouping, Groups, join_group_summary, grouping_keys
from strandfront.plans.lineage import store
from strandfront.plans.ordering import numbered, with_window_columns, sum_before

# Box plot multipliers: whiskers extend up to a multiple of the IQR, and notches a multiple of IQR / sqrt(n).
WHISKER_IQR_FACTOR = 1.5
NOTCH_WIDTH = 1.58


def value_counts(values_df: DataFrame, by: Grouping) -> DataFrame:
    """Count each distinct value per sample as ``copies``, and eagerly materialize the result."""
    return store(
        values_df.groupBy(*grouping_keys(by), "value").agg(expr("count(*) AS copies"))
    )


def sample_statistics(counts_df: DataFrame, by: Grouping) -> DataFrame:
    """Compute ``n``, ``mean``, population ``std_dev``, ``median``, minimum, maximum and quartiles per sample.

    Quartiles are the medians of the lower and upper halves. When the count is odd, both halves exclude the
    middle value for ``iqr`` and include it for ``lower_hinge`` and ``upper_hinge``.
    """
    groups = Groups.of(counts_df, by)
    cumulative_df = with_window_columns(
        counts_df, groups, ["value"], ahead=sum_before("copies")
    )
    totals_df = groups.with_totals(
        cumulative_df, n="sum(copies)", total="sum(copies * value)"
    )
    # Center on an initial estimate of the mean to preserve precision for nearly constant samples.
    centered_df = totals_df.withColumn("deviation", expr("value - total / n"))
    aggregations = {
        "estimate": "max(total / n)",
        "drift": "sum(copies * deviation) / n",
        "squares": "sum(copies * deviation * deviation) / n",
        "median": _median("0", "n"),
        "iqr": f"IF(n = 1, 0D, {_median('n - n div 2', 'n')} - {_median('0', 'n div 2')})",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "lower_hinge": _median("0", "n - n div 2"),
        "upper_hinge": _median("n div 2", "n"),
    }
    return (
        centered_df.groupBy(*groups.keys, "n")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregations.items()))
        .selectExpr(
            "*",
            "estimate + drift AS mean",
            "IF(min_value = max_value, 0D, sqrt(greatest(squares - drift * drift, 0D))) AS std_dev",
        )
        .drop("estimate", "drift", "squares")
    )


def box_plots(counts_df: DataFrame, by: Grouping) -> DataFrame:
    """Compute notched box plot statistics per sample, with ``n_outliers`` counting values beyond the whiskers."""
    groups = Groups.of(counts_df, by)
    keys = groups.keys
    box_columns = ["n", "lower_hinge", "median", "upper_hinge"]
    iqr_sql = "(upper_hinge - lower_hinge)"
    whisker_sql = f"{WHISKER_IQR_FACTOR}D * {iqr_sql}"
    notch_sql = f"{NOTCH_WIDTH}D * {iqr_sql} / sqrt(n)"
    return (
        join_group_summary(
            counts_df,
            sample_statistics(counts_df, groups).select(*keys, *box_columns),
            groups,
        )
        .filter(
            f"value BETWEEN lower_hinge - {whisker_sql} AND upper_hinge + {whisker_sql}"
        )
        .groupBy(*keys, *box_columns)
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("sum(copies) AS inliers"),
        )
        .selectExpr(
            *keys,
            "n",
            "low AS lower_whisker",
            *box_columns[1:],
            "high AS upper_whisker",
            f"median - {notch_sql} AS notch_low",
            f"median + {notch_sql} AS notch_high",
            "n - inliers AS n_outliers",
        )
    )


def approximate_quartiles(
    values_df: DataFrame, by: Grouping, rank_error: float = 0.001
) -> DataFrame:
    """Compute ``n`` and approximate ``q1``, ``median`` and ``q3`` per sample in one pass using mergeable sketches."""
    quartiles_sql = (
        f"approx_percentile(value, array(0.25D, 0.5D, 0.75D), {round(1 / rank_error)})"
    )
    return (
        values_df.groupBy(*grouping_keys(by))
        .agg(expr("count(*) AS n"), expr(f"{quartiles_sql} AS q"))
        .selectExpr(
            *grouping_keys(by), "n", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
        )
    )


def compare_algorithms(
    counts_df: DataFrame, by: Grouping, higher_is_better: str
) -> DataFrame:
    """Rank the algorithms in each group, once by mean and once by median, as indicated by ``basis``.

    Algorithms are ordered by ``centre`` in the direction given by the ``higher_is_better`` predicate, then by
    lowest ``dispersion``, then by name. ``mark`` labels the best and second-best algorithms.
    """
    groups = Groups.of(counts_df, by)
    unpivot_sql = "stack(2, 'mean', mean, std_dev, 'median', median, iqr) AS (basis, centre, dispersion)"
    stats_df = sample_statistics(counts_df, groups.within("algorithm")).selectExpr(
        *groups.keys, "algorithm", unpivot_sql
    )
    order = [
        expr(f"IF({higher_is_better}, -centre, centre)"),
        "dispersion",
        "algorithm",
    ]
    return numbered(
        groups.pin(stats_df), groups.within("basis"), order, "place", start=1
    ).selectExpr(
        *stats_df.columns,
        "int(place)",
        "CASE place WHEN 1 THEN 'best' WHEN 2 THEN 'second' END AS mark",
    )


def _median(start: str, end: str) -> str:
    """Build the SQL aggregate for the median of sorted positions ``start`` (inclusive) to ``end`` (exclusive)."""
    lower, upper = (
        f"max(IF(ahead <= ({start} + {end} - {offset}) div 2, value, NULL))"
        for offset in (1, 0)
    )
    return f"({lower} / 2 + {upper} / 2)"
