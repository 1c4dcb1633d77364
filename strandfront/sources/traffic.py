"""Parser for speed readings: ``segment code<tab>yyyy-MM-dd HH:mm:ss.SSS<tab>speed``, times in UTC."""

from pyspark.sql import DataFrame

from strandfront.functions.text import pushdown_barrier

_TIME_PATTERN = r"r'\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z'"
_SPEED_PATTERN = r"r'\A[+-]?[0-9]+\z'"


def classify_readings(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add a ``status`` column: short, bad_time, bad_speed or ok.

    ``tmc``, ``time_ms`` and ``speed`` are populated for valid lines only. Parsing is strict: fields are not
    trimmed, and out-of-range dates are rejected rather than rolled over.
    """
    time_field = "get(fields, 1)"
    speed_field = "get(fields, 2)"
    parse_expr = pushdown_barrier(
        short=r"replace(concat_ws('', get(fields, 2), get(fields, 3)), '\t') = ''",
        code="get(fields, 0)",
        instant=f"IF({time_field} RLIKE {_TIME_PATTERN}, unix_millis(try_cast(concat({time_field}, 'Z') AS timestamp_ltz)), NULL)",
        number=f"IF({speed_field} RLIKE {_SPEED_PATTERN}, try_cast({speed_field} AS int), NULL)",
    )
    error_cases = "CASE WHEN short THEN 'short' WHEN instant IS NULL THEN 'bad_time' WHEN number IS NULL THEN 'bad_speed'"
    return (
        lines.selectExpr("*", r"split(line, '\t', 4) AS fields")
        .selectExpr("*", parse_expr)
        .selectExpr("*", f"{error_cases} ELSE 'ok' END AS status")
        .selectExpr(
            *lines.columns,
            "status",
            "IF(status = 'ok', code, NULL) AS tmc",
            "IF(status = 'ok', instant, NULL) AS time_ms",
            "IF(status = 'ok', number, NULL) AS speed",
        )
    )


def extract_segment_codes(lines: DataFrame) -> DataFrame:
    """Return the ``tmc`` of every non-null line, valid or not, to bound segment sizes without full parsing."""
    return lines.filter("line IS NOT NULL").selectExpr(
        r"substring_index(line, '\t', 1) AS tmc"
    )
