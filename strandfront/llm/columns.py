"""Helpers for operators that add columns to a DataFrame while leaving its other columns unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    split,
    transform,
)

from strandfront.storage import get_file_size

_SMALL_INPUT_BYTES = 1 << 27
_MIN_TASK_BYTES = 1 << 18


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character bypasses the regex engine.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def lookup_table(values: Sequence[int]) -> Column:
    """Build a constant integer array from one string literal, avoiding an expression per element in the query plan."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def with_struct_fields(
    df: DataFrame, struct_col: Column, column_names: Sequence[str]
) -> DataFrame:
    """Expand a struct's fields into the columns ``column_names``, replacing existing columns with those names.

    The fields come from a generator expression, so downstream filters and projections cannot recompute the struct.
    """
    replaced_names = {name.lower() for name in column_names}
    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)).alias(*column_names))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across the cores, since text processing is expensive per byte."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    total_bytes = sum(get_file_size(spark, file) for file in files)
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if total_bytes <= _SMALL_INPUT_BYTES and num_partitions > len(files)
        else df
    )
