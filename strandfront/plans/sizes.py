"""Estimate the size of a table before broadcasting or collecting it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from strandfront.plans.limits import BROADCAST_BYTES, BROADCAST_ROWS

_FIELD_BYTES = 8


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int

    @classmethod
    def of(cls, df: DataFrame, row_count: int | None = None) -> TableSize:
        """Measure ``df``. No Spark job runs if ``row_count`` is given and all columns are fixed-width."""
        fixed_bytes, size_exprs = _struct_bytes(df.schema, "")
        if row_count is not None and not size_exprs:
            return cls(row_count, row_count * fixed_bytes)
        return cls(
            *df.selectExpr(
                "count(*)",
                f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *size_exprs])}), 0)",
            ).first()
        )

    def fits_broadcast(self, spark: SparkSession) -> bool:
        return self.rows <= BROADCAST_ROWS(spark) and self.bytes <= BROADCAST_BYTES(
            spark
        )


def _struct_bytes(schema: StructType, prefix: str) -> tuple[int, list[str]]:
    field_sizes = [
        _value_bytes(field.dataType, f"{prefix}`{field.name.replace('`', '``')}`")
        for field in schema
    ]
    return _FIELD_BYTES + sum(fixed_bytes for fixed_bytes, _ in field_sizes), [
        expr for _, size_exprs in field_sizes for expr in size_exprs
    ]


def _value_bytes(data_type: DataType, expr: str) -> tuple[int, list[str]]:
    """Return a type's fixed size in bytes, and SQL expressions for the sizes of its variable-length parts."""
    if isinstance(data_type, StructType):
        return _struct_bytes(data_type, f"{expr}.")
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_bytes(ArrayType(entry_type), f"map_entries({expr})")
    if isinstance(data_type, ArrayType):
        fixed_bytes, size_exprs = _value_bytes(data_type.elementType, "_item")
        sum_expr = f"aggregate({expr}, 0L, (_sum, _item) -> {' + '.join(['_sum', str(fixed_bytes), *size_exprs])})"
        return 2 * _FIELD_BYTES, [
            f"coalesce({sum_expr if size_exprs else f'{fixed_bytes}L * array_size({expr})'}, 0)"
        ]
    return _FIELD_BYTES, (
        [f"coalesce(octet_length({expr}), 0)"]
        if isinstance(data_type, StringType | BinaryType)
        else []
    )
