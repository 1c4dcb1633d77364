"""Handle invalid input lines by failing the job or quarantining them."""

from pyspark.sql import DataFrame

# The leading underscore makes readers of the job's output folder skip this subfolder.
QUARANTINE_FOLDER = "_rejected"


class RejectedInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid input line."""


def raise_if_rejected(rejected_df: DataFrame) -> None:
    for row in rejected_df.take(1):
        raise RejectedInputError(f"rejected input: {row.asDict()}")


def write_quarantine(rejected_df: DataFrame, folder: str) -> None:
    """Write the rejected lines to a Parquet table inside the job's output folder."""
    rejected_df.write.parquet(f"{folder}/{QUARANTINE_FOLDER}")
