"""Validation of rows against their problem's dimensions."""

from pyspark.sql import DataFrame

from strandfront.functions.vectors import is_finite, is_finite_vector

COLUMN_CHECKS = {
    "objectives": is_finite_vector("objectives", "n_objectives"),
    "variables": is_finite_vector("variables", "n_variables"),
    "violation": is_finite("violation"),
}


def with_dimensions(
    df: DataFrame, problems: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``n_objectives`` and ``n_variables`` of each row's problem."""
    return df.join(
        problems.select("problem", "n_objectives", "n_variables"), "problem", how
    )


def filter_valid_rows(df: DataFrame, problems: DataFrame, *columns: str) -> DataFrame:
    """Return the rows of known problems whose given ``columns`` are finite and, for arrays, of the expected length.

    The other operators on solutions expect their input to have passed this validation.
    """
    return (
        with_dimensions(df, problems)
        .filter(" AND ".join(COLUMN_CHECKS[c] for c in columns))
        .select(*df.columns)
    )
