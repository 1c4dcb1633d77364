"""Helpers for incrementally loading a stored table by UTC day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strandfront.sinks.tables import StoredTable

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_day(time_column: str) -> str:
    """Return SQL for a ``day`` column holding the timestamp's UTC date as days since the Unix epoch."""
    return f"int(floor(unix_seconds({time_column}) / {_SECONDS_PER_DAY})) AS day"


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Return the sorted distinct ``day`` values. Dates have low cardinality, so collecting them is safe."""
    return sorted(day for (day,) in df.select("day").distinct().collect())


def filter_by_id_range(table: StoredTable, df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of ``table`` whose ids fall between the minimum and maximum id in ``df``.

    Ids increase over time, so the range filter lets the scan skip nearly all stored files.
    """
    if not table.versions():
        return table.read()
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    return table.read().filter(col(id_column).between(min_id, max_id))
