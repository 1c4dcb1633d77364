"""Size thresholds at which operators switch strategy, each configurable through the Spark conf."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def __call__(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 2:
            raise ValueError(f"{self.key} must be at least 2, not {value}")
        return value


# Maximum rows of one group per task for sorting and other near-linear work.
TASK_ROWS = ConfigLimit("spark.strandfront.taskRows", 100_000)
# Maximum rows of one group per task for pairwise comparisons.
TILE_ROWS = ConfigLimit("spark.strandfront.tileRows", 2_000)
# Maximum row count and size in bytes of a broadcast table.
BROADCAST_ROWS = ConfigLimit("spark.strandfront.broadcastRows", 500_000)
BROADCAST_BYTES = ConfigLimit("spark.strandfront.broadcastBytes", 1 << 26)
# Number of consecutive positions in a file (bytes, bases or records) per block.
BLOCK_SPAN = ConfigLimit("spark.strandfront.blockSpan", 1 << 20)
# Bytes of one file formatted or decoded per task. Larger files are written in sections and then concatenated.
SECTION_BYTES = ConfigLimit("spark.strandfront.sectionBytes", 1 << 27)
# Rows per key range of a stored table. Changing any row rewrites its entire range.
RANGE_ROWS = ConfigLimit("spark.strandfront.rangeRows", 250_000)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
