"""DuckDB reference SQL for the traffic queries."""

_PARSED_CTES = r"""
    fields AS (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM traffic_lines),
    parsed AS (
        SELECT *, f[1] AS tmc, epoch_ms(try_cast(f[2] AS TIMESTAMP)) AS time_ms, try_cast(f[3] AS INT) AS speed,
            CASE WHEN line IS NULL OR len(f) < 3 THEN 'short'
                WHEN strftime(try_cast(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') IS DISTINCT FROM f[2]
                    THEN 'bad_time'
                WHEN speed IS NULL OR NOT regexp_full_match(f[3], '[+-]?[0-9]+') THEN 'bad_speed'
                ELSE 'ok' END AS status
        FROM fields)"""


def _build_windows_query(condition: str) -> str:
    return f"""
    WITH RECURSIVE {_PARSED_CTES},
    readings AS (
        SELECT tmc, time_ms, speed, row_number() OVER segment AS place, sum(speed) OVER segment AS so_far
        FROM parsed WHERE status = 'ok' AND {condition}
        WINDOW segment AS (PARTITION BY tmc ORDER BY time_ms, speed ROWS UNBOUNDED PRECEDING)),
    firsts AS (SELECT * FROM readings QUALIFY place = min(place) OVER (PARTITION BY tmc, time_ms)),
    possible AS MATERIALIZED (
        SELECT a.tmc, a.place AS opens, b.place AS closes, a.time_ms AS start_ms, b.time_ms AS end_ms,
            b.so_far - a.so_far + a.speed AS total
        FROM readings a ASOF JOIN firsts b ON a.tmc = b.tmc AND a.time_ms + 300000 <= b.time_ms),
    actual AS (
        SELECT * FROM possible WHERE opens = 1
        UNION ALL SELECT p.* FROM actual JOIN possible p ON p.tmc = actual.tmc AND p.opens = actual.closes + 1)
    SELECT tmc, start_ms, end_ms, closes - opens + 1 AS n_readings,
        (total // (closes - opens))::BIGINT AS avg_speed
    FROM actual"""


TRAFFIC_WINDOWS = _build_windows_query("true")

TIMELY_WINDOWS = _build_windows_query(
    "abs(time_ms * 1000 - epoch_us(received_at)) <= 600000000"
)

TRAFFIC_INGEST = f"""
    WITH {_PARSED_CTES}
    SELECT line_id, feed, count(*) AS n_deliveries, status, IF(status = 'ok', tmc, NULL) AS tmc,
        IF(status = 'ok', time_ms, NULL) AS time_ms, IF(status = 'ok', speed, NULL) AS speed
    FROM parsed GROUP BY ALL"""
