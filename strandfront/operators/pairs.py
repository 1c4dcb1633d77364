"""Pairwise reports, which return one row per pair of rows in a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr

from strandfront.functions.binary import pack_bit_string, count_ones, is_bit_string
from strandfront.functions.dominance import CONSTRAINED_CRITERIA
from strandfront.functions.vectors import vector_sum
from strandfront.operators.crowding import with_rank_and_crowding
from strandfront.plans.groups import Grouping, grouping_keys
from strandfront.plans.lineage import checkpoint
from strandfront.plans.tiles import unordered_pairs

_MAX_UNROLLED_ELEMENTS = 16


def dominance_pairs(
    df: DataFrame, by: Grouping, id_column: str, criteria: str = CONSTRAINED_CRITERIA
) -> DataFrame:
    """Return each pair's ``dominance`` (-1 if a dominates, 1 if b does), ``same_objectives`` and tournament winner.

    ``preferred_id`` is the dominating row, otherwise the row with the greater crowding distance, otherwise null.
    """
    scored_df = with_rank_and_crowding(df, by, id_column, criteria).selectExpr(
        *grouping_keys(by),
        f"{id_column} AS id",
        "objectives",
        f"{criteria} AS criteria",
        "crowding",
    )
    pairs_df = _pairs_with_sums(
        checkpoint(scored_df),
        by,
        ahead=("criteria", "int({a} < {b})"),
        behind=("criteria", "int({a} > {b})"),
        unequal=("objectives", "int({a} != {b})"),
    )
    return pairs_df.withColumn(
        "dominance", expr("int(behind > 0) - int(ahead > 0)")
    ).selectExpr(
        "id_a",
        "id_b",
        "dominance",
        "unequal = 0 AS same_objectives",
        "CASE WHEN dominance < 0 THEN id_a WHEN dominance > 0 THEN id_b "
        "WHEN crowding_a > crowding_b THEN id_a WHEN crowding_a < crowding_b THEN id_b END AS preferred_id",
    )


def pair_distances(
    df: DataFrame, by: Grouping, id_column: str, **vectors: str
) -> DataFrame:
    """Return each pair's Euclidean distance for every named vector expression, or null if either vector is null."""
    vector_exprs = (f"{sql} AS {name}_vector" for name, sql in vectors.items())
    squared_diffs = {
        name: (f"{name}_vector", "({a} - {b}) * ({a} - {b})") for name in vectors
    }
    pairs_df = _pairs_with_sums(
        df.selectExpr(*grouping_keys(by), f"{id_column} AS id", *vector_exprs),
        by,
        **squared_diffs,
    )
    return pairs_df.selectExpr(
        "id_a", "id_b", *(f"sqrt({name}) AS {name}" for name in vectors)
    )


def hamming_pairs(df: DataFrame, by: Grouping, id_column: str) -> DataFrame:
    """Return the counts of 1s, Hamming ``distance`` and ``may_mate`` for each pair of equal-length ``bits`` strings.

    ``may_mate`` requires a distance of at least a quarter of the length, below which recombination is not worthwhile.
    Rows without a valid bit string are dropped.
    """
    keys = grouping_keys(by)
    packed_df = df.filter(is_bit_string("bits")).selectExpr(
        *keys,
        "length(bits) AS n_bits",
        f"{id_column} AS id",
        f"{count_ones('bits')} AS ones",
        f"{pack_bit_string('bits')} AS words",
    )
    return _pairs_with_sums(
        packed_df, [*keys, "n_bits"], distance=("words", "bit_count({a} ^ {b})")
    ).selectExpr(
        "id_a",
        "id_b",
        *keys,
        "ones_a",
        "ones_b",
        "int(distance)",
        "distance >= n_bits div 4 AS may_mate",
    )


def _pairs_with_sums(
    df: DataFrame, by: Grouping, **sum_specs: tuple[str, str]
) -> DataFrame:
    """Pair rows by ``id`` and add one element-wise sum for each of ``sum_specs``.

    Each spec is an array column and a SQL template over its elements {a} and {b}. Spark interprets higher-order
    functions but generates code for arithmetic, so short arrays are unrolled into columns before the join.
    """
    array_columns = sorted({name for name, _ in sum_specs.values()})
    max_sizes = (
        df.agg(*(F.max(array_size(name)).alias(name) for name in array_columns))
        .first()
        .asDict()
    )
    unrolled_sizes = {
        name: size
        for name, size in max_sizes.items()
        if 0 < (size or 0) <= _MAX_UNROLLED_ELEMENTS
    }
    element_exprs = (
        f"IF(array_size({name}) <= {i}, 0, {name}[{i}]) AS {name}{i}"
        for name in unrolled_sizes
        for i in range(unrolled_sizes[name])
    )

    def build_sum_sql(name: str, template: str) -> str:
        if name in unrolled_sizes:
            return " + ".join(
                template.format(a=f"{name}{i}_a", b=f"{name}{i}_b")
                for i in range(unrolled_sizes[name])
            )
        return vector_sum(
            f"zip_with({name}_a, {name}_b, (_a, _b) -> {template.format(a='_a', b='_b')})"
        )

    pairs_df = unordered_pairs(df.selectExpr("*", *element_exprs), by, "id")
    return pairs_df.withColumns(
        {column: expr(build_sum_sql(*spec)) for column, spec in sum_specs.items()}
    )
