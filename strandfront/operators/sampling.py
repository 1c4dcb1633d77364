"""Random sampling within groups. Results are deterministic for a given seed, regardless of input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.arguments import require_positive
from strandfront.functions.draws import uniform, random_int_below
from strandfront.operators.grid import BISECTIONS, cell_counts, with_grid_cell
from strandfront.plans.groups import Grouping, Groups
from strandfront.plans.lineage import checkpoint
from strandfront.plans.ordering import numbered, with_window_columns, sum_before


def sample_pairs(
    df: DataFrame, by: Grouping, id_column: str, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / 2) ordered pairs ``id_a``, ``id_b`` of distinct rows from each group of n rows.

    All pairs are equally likely. The row of a single-row group is paired with itself.
    """
    groups = Groups.of(df, by)
    keys = list(groups.keys)
    sized_df = groups.with_totals(df.select(*keys, id_column), _size="count(*)")
    indexed_df = checkpoint(numbered(sized_df, groups, [id_column], "_place"))
    first_index_sql = random_int_below("_size", seed, *keys, "_place", "'first'")
    offset_sql = random_int_below(
        "greatest(_size - 1, 1)", seed, *keys, "_place", "'step'"
    )
    draws_df = indexed_df.filter("2 * _place < _size").selectExpr(
        *keys,
        "_place AS draw_no",
        f"{first_index_sql} AS _a",
        f"pmod({first_index_sql} + 1 + {offset_sql}, _size) AS _b",
    )
    for side in "ab":
        ids_df = indexed_df.selectExpr(
            *keys, f"_place AS _{side}", f"{id_column} AS id_{side}"
        )
        draws_df = draws_df.join(ids_df, [*keys, f"_{side}"])
    return draws_df.select(*keys, "draw_no", "id_a", "id_b")


def sample_cells_by_inverse_density(
    df: DataFrame,
    by: Grouping,
    n_draws: int,
    seed: int = 0,
    bisections: int = BISECTIONS,
) -> DataFrame:
    """Sample occupied grid cells with replacement, with probability proportional to 1 / ``n_rows``.

    Each cell is assigned a subinterval of [0, 1). Subintervals and draws are binned into equal-width buckets,
    which turns the range join into an equi-join. Weights are integers, so their cumulative sum is exact.
    """
    groups = Groups.of(df, by)
    keys = list(groups.keys)
    cells_df = cell_counts(with_grid_cell(df, groups, bisections), groups)
    weighted_df = checkpoint(
        cells_df.withColumn("_weight", expr("cast(1e18D / n_rows AS decimal(28, 0))"))
    )
    intervals_df = (
        with_window_columns(
            groups.with_totals(weighted_df, _total="sum(_weight)"),
            groups,
            ["cell"],
            _ahead=sum_before("_weight"),
        )
        .selectExpr(
            "*",
            "double(_ahead) / double(_total) AS _from",
            "double(_ahead + _weight) / double(_total) AS _to",
        )
        .withColumn(
            "_slot",
            expr(
                f"explode(sequence(floor(_from * {n_draws}), floor(_to * {n_draws})))"
            ),
        )
    )
    draws_df = (
        _explode_draws(weighted_df.select(*keys).distinct(), n_draws)
        .withColumn("_dart", expr(uniform(seed, *keys, "draw_no")))
        .withColumn("_slot", expr(f"floor(_dart * {n_draws})"))
    )
    matched_df = draws_df.join(intervals_df, [*keys, "_slot"]).filter(
        "_from <= _dart AND _dart < _to"
    )
    return matched_df.select(*keys, "draw_no", "cell", "n_rows")


def sample_from_sparse_cells(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    n_draws: int,
    seed: int = 0,
    bisections: int = BISECTIONS,
) -> DataFrame:
    """Sample rows by binary tournament: pick the sparser of two random occupied cells, then a random row from it.

    Ties go to the first cell, which is unbiased because both cells are drawn from the same distribution.
    """
    groups = Groups.of(df, by)
    keys = list(groups.keys)
    row_cells_df = checkpoint(
        with_grid_cell(df, groups, bisections).select(*keys, "cell", id_column)
    )
    cells_df = checkpoint(
        numbered(cell_counts(row_cells_df, groups), groups, ["cell"], "_number")
    )
    tournaments_df = _explode_draws(
        cells_df.groupBy(*keys).agg(expr("count(*) AS _cells")), n_draws
    )
    for side in ("_first", "_second"):
        tournaments_df = tournaments_df.withColumn(
            "_number",
            expr(random_int_below("_cells", seed, *keys, "draw_no", f"'{side}'")),
        )
        cell_lookup_df = cells_df.selectExpr(
            *keys, "_number", f"struct(cell, n_rows) AS {side}"
        )
        tournaments_df = tournaments_df.join(cell_lookup_df, [*keys, "_number"])
    winners_df = (
        tournaments_df.selectExpr(
            *keys,
            "draw_no",
            "IF(_second.n_rows < _first.n_rows, _second, _first) AS _won",
        )
        .select(*keys, "draw_no", "_won.*")
        .withColumn(
            "_member",
            expr(random_int_below("n_rows", seed, *keys, "draw_no", "'member'")),
        )
    )
    members_df = numbered(row_cells_df, groups.within("cell"), [id_column], "_member")
    return winners_df.join(members_df, [*keys, "cell", "_member"]).select(
        *keys, "draw_no", id_column, "cell", "n_rows"
    )


def _explode_draws(groups_df: DataFrame, n_draws: int) -> DataFrame:
    require_positive(draws=n_draws)
    return groups_df.withColumn("draw_no", expr(f"explode(sequence(0, {n_draws - 1}))"))
