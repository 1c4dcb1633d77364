"""Pairwise two-sided Wilcoxon rank-sum tests between the algorithms in each group."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf
from pyspark.sql.types import DoubleType

from strandfront.operators.statistics import sample_statistics
from strandfront.plans.groups import Grouping, Groups, join_group_summary
from strandfront.plans.ordering import with_window_columns, sum_before

SIGNIFICANCE = 0.05
# The exact distribution is used when both samples are smaller than this and there are no ties.
EXACT_TEST_THRESHOLD = 50


def rank_sum_tests(
    value_counts_df: DataFrame,
    by: Grouping,
    higher_is_better: str,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test each pair of algorithms in a group and return a ``verdict`` on the first: better, worse or none.

    ``u`` counts the pairs of values in which the first is greater, with ties counting as half. It is computed from
    a cumulative sum over the ``value_counts``, which avoids a cross join of values. For a significant difference,
    the verdict compares the medians in the direction given by the predicate ``higher_is_better``.
    """
    groups = Groups.of(value_counts_df, by)
    sample_groups = groups.within("algorithm")
    pair_groups = groups.within("algorithm_a", "algorithm_b")
    medians_df = sample_statistics(value_counts_df, sample_groups).selectExpr(
        *groups.keys, "algorithm AS opponent", "median"
    )
    pooled_df = (
        join_group_summary(value_counts_df, medians_df, groups)
        .where("algorithm != opponent")
        .selectExpr(
            "*",
            "least(algorithm, opponent) AS algorithm_a",
            "greatest(algorithm, opponent) AS algorithm_b",
            "algorithm < opponent AS is_a",
        )
        .groupBy(*pair_groups.keys, "value")
        .agg(
            expr("sum(IF(is_a, copies, 0)) AS in_a"),
            expr("sum(IF(is_a, 0, copies)) AS in_b"),
            expr("max(IF(is_a, NULL, median)) AS median_a"),
            expr("max(IF(is_a, median, NULL)) AS median_b"),
        )
    )
    tests_df = (
        with_window_columns(
            pooled_df, pair_groups, ["value"], b_below=sum_before("in_b")
        )
        .groupBy(*pair_groups.keys)
        .agg(
            expr("sum(in_a) AS n_a"),
            expr("sum(in_b) AS n_b"),
            expr("sum(in_a * (b_below + in_b / 2)) AS u"),
            expr("sum(pow(in_a + in_b, 3) - (in_a + in_b)) AS ties"),
            expr("max(median_a) AS median_a"),
            expr("max(median_b) AS median_b"),
        )
        .withColumn(
            "p_value", pandas_udf(p_values, DoubleType())("n_a", "n_b", "u", "ties")
        )
    )
    a_is_better_sql = (
        f"IF({higher_is_better}, median_a >= median_b, median_a <= median_b)"
    )
    verdict_sql = f"CASE WHEN p_value > {significance!r}D THEN 'none' WHEN {a_is_better_sql} THEN 'better' ELSE 'worse' END"
    return tests_df.selectExpr(
        *pair_groups.keys, "n_a", "n_b", "u", "p_value", f"{verdict_sql} AS verdict"
    )


def win_counts(tests_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each algorithm's ``wins``, ``losses`` and ``draws`` in the ``rank_sum_tests`` results, grouped by ``keys``."""
    unpivot_sql = (
        "stack(2, algorithm_a, 'better', algorithm_b, 'worse') AS (algorithm, winning)"
    )
    return (
        tests_df.selectExpr(*keys, "verdict", unpivot_sql)
        .groupBy(*keys, "algorithm")
        .agg(
            expr("count_if(verdict = winning) AS wins"),
            expr("count_if(verdict NOT IN (winning, 'none')) AS losses"),
            expr("count_if(verdict = 'none') AS draws"),
        )
    )


def p_values(
    n_a: pd.Series, n_b: pd.Series, u: pd.Series, ties: pd.Series
) -> pd.Series:
    """Compute two-sided p-values.

    They are exact for small samples without ties. Otherwise they use the normal approximation with tie and
    continuity corrections.
    """
    cdf_cache = {}

    def compute_p_value(m: int, n: int, statistic: float, tie_term: float) -> float:
        min_u = min(statistic, m * n - statistic)
        if max(m, n) < EXACT_TEST_THRESHOLD and tie_term == 0:
            if (m, n) not in cdf_cache:
                cdf_cache[m, n] = _mann_whitney_cdf(m, n)
            return min(1.0, 2 * cdf_cache[m, n][int(min_u)])
        deviation = m * n / 2 - min_u - 0.5
        if deviation <= 0:
            return 1.0
        variance = m * n / 12 * (m + n + 1 - tie_term / ((m + n) * (m + n - 1)))
        return math.erfc(deviation / math.sqrt(2 * variance))

    return pd.Series(
        map(compute_p_value, n_a.tolist(), n_b.tolist(), u.tolist(), ties.tolist()),
        dtype=float,
    )


def _mann_whitney_cdf(m: int, n: int) -> np.ndarray:
    """Return P(U <= u) for every u. The counts of orderings per u are the coefficients of a Gaussian binomial."""
    counts = np.zeros(m * n + 1, object)
    counts[0] = 1
    for i in range(1, m + 1):
        counts[n + i :] = counts[n + i :] - counts[: -(n + i)]
        for start in range(i):
            counts[start::i] = np.cumsum(counts[start::i])
    return np.cumsum(counts) / math.comb(m + n, m)
