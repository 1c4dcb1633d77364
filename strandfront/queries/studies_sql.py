"""DuckDB reference SQL for the study queries."""

from strandfront.queries.inputs_sql import (
    is_finite_list,
    number,
    numbers,
    pareto_dominates,
)

_PATH_COLUMNS = """split_part(file_path, '/', 1) AS study, split_part(file_path, '/', 3) AS algorithm,
    split_part(file_path, '/', 4) AS problem"""

_SAMPLES_CTE = f"""
    samples AS (
        SELECT {_PATH_COLUMNS}, split_part(file_path, '/', 5) AS indicator, count(value) AS n,
            count(*) - count(value) AS n_rejected, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v
        FROM (SELECT file_path, {number("line")} AS value FROM study_lines)
        WHERE regexp_full_match(file_path, '[^/]+/data/[^/]+/[^/]+/(HV|SPREAD|EPSILON|GD|IGD)')
        GROUP BY file_path)"""

STUDY_STATISTICS = f"""
    WITH {_SAMPLES_CTE}
    SELECT study, algorithm, problem, indicator, n, n_rejected, coalesce(list_avg(v), 'NaN') AS mean,
        coalesce(list_stddev_pop(list_transform(v, lambda x: x - v[1])), 'NaN') AS std_dev,
        coalesce(list_median(v), 'NaN') AS median,
        coalesce(IF(n = 1, 0, list_median(v[n - n // 2 + 1:]) - list_median(v[:n // 2])), 'NaN') AS iqr,
        coalesce(v[1], 'NaN') AS min_value, coalesce(v[-1], 'NaN') AS max_value
    FROM samples"""

STUDY_COMPARISON_TABLES = f"""
    WITH statistics AS (SELECT * FROM ({STUDY_STATISTICS}) WHERE n > 0),
    entries AS (
        SELECT *, 'mean' AS basis, IF(min_value = max_value, median, mean) AS centre, std_dev AS dispersion
        FROM statistics
        UNION ALL SELECT *, 'median', median, iqr FROM statistics)
    SELECT study, algorithm, problem, indicator, basis, centre, dispersion,
        row_number() OVER (
            PARTITION BY study, problem, indicator, basis
            ORDER BY IF(indicator = 'HV', -centre, centre), dispersion, algorithm)::INT AS place,
        ['best', 'second'][place] AS mark
    FROM entries"""

STUDY_BOX_PLOTS = f"""
    WITH {_SAMPLES_CTE},
    boxes AS (
        SELECT *, list_median(v[:n - n // 2]) AS low, list_median(v[n // 2 + 1:]) AS high
        FROM samples WHERE n > 0),
    fenced AS (
        SELECT *, list_filter(v, lambda x: x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low))
            AS inliers
        FROM boxes)
    SELECT study, algorithm, problem, indicator, n, inliers[1] AS lower_whisker, low AS lower_hinge,
        list_median(v) AS median, high AS upper_hinge, inliers[-1] AS upper_whisker,
        median - 1.58 * (high - low) / sqrt(n) AS notch_low, median + 1.58 * (high - low) / sqrt(n) AS notch_high,
        n - len(inliers) AS n_outliers
    FROM fenced"""

FRONT_FILES_LOAD = rf"""
    WITH parsed AS (SELECT file_path, line_no, {_PATH_COLUMNS}, {numbers("line")} AS vector FROM study_lines)
    SELECT f.file_path, f.line_no, f.study, f.algorithm, f.problem,
        split_part(f.file_path, '.', -1)::BIGINT AS run_no, f.vector AS objectives,
        IF({is_finite_list("v.vector", "n_variables")}, v.vector, NULL) AS variables
    FROM parsed f JOIN problems USING (problem)
    LEFT JOIN parsed v
        ON v.line_no = f.line_no AND v.file_path = regexp_replace(f.file_path, 'FUN(\.[0-9]+)$', 'VAR\1')
    WHERE regexp_full_match(f.file_path, '[^/]+/data/[^/]+/[^/]+/FUN\.[0-9]{{1,18}}')
        AND {is_finite_list("f.vector", "n_objectives")}"""

FRONT_FILES_FILTER = f"""
    WITH points AS (
        SELECT file_path, line_no, objectives, count(*) OVER (PARTITION BY file_path) AS n_points
        FROM ({FRONT_FILES_LOAD}))
    SELECT b.*, count(*) OVER (PARTITION BY b.file_path) AS n_kept
    FROM points b ANTI JOIN points a ON a.file_path = b.file_path AND {pareto_dominates("a.objectives", "b.objectives")}"""
