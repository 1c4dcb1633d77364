"""Queries on ``traffic_lines``, the raw speed readings of road segments."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.jobs.traffic import ReadingStore, WindowStore, write_windows
from strandfront.plans.lineage import new_scratch_path
from strandfront.sources.tables import read_table, stream_table
from strandfront.streaming.windows import LiveWindows


def traffic_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write each segment's five-minute average speeds."""
    return write_windows(
        read_table(spark, folder, "traffic_lines"), new_scratch_path(spark, "windows")
    )


def traffic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw lines into typed and quarantine tables, and return each line's parse status."""
    ingested_df = ReadingStore(spark, new_scratch_path(spark, "readings")).ingest(
        read_table(spark, folder, "traffic_lines")
    )
    return ingested_df.select(
        "line_id", "feed", "n_deliveries", "status", "tmc", "time_ms", "speed"
    )


def traffic_windows_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert windows from daily batches, recomputing those affected by late-arriving readings."""
    store = WindowStore(spark, new_scratch_path(spark, "windows"))
    store.load(read_table(spark, folder, "traffic_lines"))
    return store.windows.read()


def traffic_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute windows from a stream of traffic lines, using only on-time readings."""
    streaming_windows = LiveWindows(spark, new_scratch_path(spark, "live-windows"))
    streaming_windows.finish(stream_table(spark, folder, "traffic_lines"))
    return streaming_windows.windows.read()
