"""DuckDB reference SQL for the front queries that do not depend on hypervolume."""

from strandfront.queries.inputs_sql import distance, pareto_dominates, select_valid_rows

_FRONT_KEYS = "algorithm, problem, run_no, evaluations"
_NORMALIZED_OBJECTIVES = "list_transform(list_zip(objectives, low, high), lambda z: (z[1] - z[2]) / (z[3] - z[2]))"

_POINTS_CTE = f"""
    points AS (SELECT *, count(*) OVER (PARTITION BY {_FRONT_KEYS}) AS n_points FROM ({select_valid_rows("front_points")})),
    known AS ({select_valid_rows("reference_points")}),
    ranges AS (
        SELECT problem, axis, min(x) AS ref_min, max(x) AS ref_max
        FROM (SELECT problem, unnest(objectives) AS x, generate_subscripts(objectives, 1) AS axis FROM known)
        GROUP BY ALL),
    limits AS (
        SELECT problem, list(ref_min ORDER BY axis) AS low, list(ref_max ORDER BY axis) AS high
        FROM ranges GROUP BY ALL HAVING bool_and(ref_min < ref_max)),
    front AS (SELECT {_FRONT_KEYS}, n_points, point_id, {_NORMALIZED_OBJECTIVES} AS a FROM points JOIN limits USING (problem)),
    target AS (SELECT problem, ref_id, {_NORMALIZED_OBJECTIVES} AS r FROM known JOIN limits USING (problem))"""

FRONT_NORMALIZE = f"""
    WITH {_POINTS_CTE}
    SELECT point_id, (axis - 1)::INT AS objective_no, ref_min, ref_max,
        (objectives[axis] - ref_min) / nullif(ref_max - ref_min, 0) AS scaled,
        IF(scaled IS NULL, NULL, least(greatest(1 - scaled, 0), 1)) AS inverted
    FROM points JOIN ranges USING (problem)"""

NEAREST_REFERENCE_POINT = f"""
    WITH {_POINTS_CTE}
    SELECT point_id, problem, best.ref_id, best.distance
    FROM (
        SELECT point_id, problem,
            min({{distance: {distance("points.objectives", "known.objectives")}, ref_id: ref_id}}) AS best
        FROM points JOIN known USING (problem) GROUP BY point_id, problem)"""

FRONT_GENERATIONAL_DISTANCE = f"""
    WITH {_POINTS_CTE}
    SELECT {_FRONT_KEYS}, count(*) AS n_points, sqrt(sum(d * d)) / count(*) AS gd
    FROM (
        SELECT {_FRONT_KEYS}, min({distance("a", "r")}) AS d
        FROM front JOIN target USING (problem) GROUP BY {_FRONT_KEYS}, point_id)
    GROUP BY ALL"""

FRONT_INVERTED_DISTANCE = f"""
    WITH {_POINTS_CTE}
    SELECT {_FRONT_KEYS}, n_points, count(*) AS n_reference, sqrt(sum(d * d)) / count(*) AS igd
    FROM (
        SELECT {_FRONT_KEYS}, n_points, min({distance("a", "r")}) AS d
        FROM front JOIN target USING (problem) GROUP BY {_FRONT_KEYS}, n_points, ref_id)
    GROUP BY ALL"""


def _build_epsilon_query(gap_expr: str, is_defined_expr: str) -> str:
    return f"""
    WITH {_POINTS_CTE},
    pairs AS (
        SELECT {_FRONT_KEYS}, n_points, ref_id, list_zip(points.objectives, known.objectives) AS zipped
        FROM points JOIN known USING (problem))
    SELECT {_FRONT_KEYS}, n_points, IF(bool_and(defined), max(gap), NULL) AS epsilon
    FROM (
        SELECT {_FRONT_KEYS}, n_points, min(list_max(list_transform(zipped, lambda z: {gap_expr}))) AS gap,
            bool_and(list_bool_and(list_transform(zipped, lambda z: {is_defined_expr}))) AS defined
        FROM pairs GROUP BY {_FRONT_KEYS}, n_points, ref_id)
    GROUP BY ALL"""


FRONT_EPSILON_ADDITIVE = _build_epsilon_query("z[1] - z[2]", "true")

FRONT_EPSILON_MULTIPLICATIVE = _build_epsilon_query(
    "z[1] / z[2]", "sign(z[1]) * sign(z[2]) = 1"
)

_SPREAD_RATIO = """coalesce(
    (e + list_sum(list_transform(gaps, lambda g: abs(g - mean)))) / (e + list_sum(gaps)), 1)"""

FRONT_SPREAD = f"""
    WITH {_POINTS_CTE},
    steps AS (SELECT *, lag(a) OVER (PARTITION BY {_FRONT_KEYS} ORDER BY a) AS b FROM front WHERE len(a) = 2),
    fronts AS (
        SELECT {_FRONT_KEYS}, n_points, min(a) AS head, max(a) AS tail, list({distance("a", "b")}) AS gaps
        FROM steps GROUP BY {_FRONT_KEYS}, n_points),
    ends AS (SELECT problem, min(r) AS ref_head, max(r) AS ref_tail FROM target GROUP BY ALL)
    SELECT {_FRONT_KEYS}, n_points, {_SPREAD_RATIO} AS spread
    FROM (
        SELECT *, list_avg(gaps) AS mean, {distance("head", "ref_head")} + {distance("tail", "ref_tail")} AS e
        FROM fronts JOIN ends USING (problem))"""

FRONT_GENERALIZED_SPREAD = f"""
    WITH {_POINTS_CTE},
    extremes AS (
        SELECT problem, axis, last(r ORDER BY list_reverse(r[:axis]), ref_id) AS r
        FROM target JOIN ranges USING (problem) GROUP BY problem, axis),
    offsets AS (
        SELECT {_FRONT_KEYS}, sum(d) AS e
        FROM (
            SELECT {_FRONT_KEYS}, min({distance("a", "r")}) AS d
            FROM front JOIN extremes USING (problem) GROUP BY {_FRONT_KEYS}, axis)
        GROUP BY ALL),
    fronts AS (
        SELECT {_FRONT_KEYS}, count(*) AS n_points, list(d) AS gaps, avg(d) AS mean
        FROM (
            SELECT {_FRONT_KEYS}, min(nullif({distance("own.a", "other.a")}, 0)) AS d
            FROM front own JOIN front other USING ({_FRONT_KEYS}) GROUP BY {_FRONT_KEYS}, own.point_id)
        GROUP BY ALL)
    SELECT {_FRONT_KEYS}, n_points, {_SPREAD_RATIO} AS generalized_spread FROM fronts JOIN offsets USING ({_FRONT_KEYS})"""

FRONT_CHANGES = f"""
    WITH vectors AS (SELECT DISTINCT {_FRONT_KEYS}, objectives FROM ({select_valid_rows("front_points")})),
    fronts AS (
        SELECT {_FRONT_KEYS}, count(*) AS size, lag(evaluations) OVER run AS earlier, lag(size) OVER run AS earlier_size
        FROM vectors GROUP BY {_FRONT_KEYS} WINDOW run AS (PARTITION BY algorithm, problem, run_no ORDER BY evaluations)),
    shared AS (
        SELECT algorithm, problem, run_no, a.evaluations, b.evaluations AS earlier, count(*) AS n
        FROM vectors a JOIN vectors b USING (algorithm, problem, run_no, objectives) GROUP BY ALL)
    SELECT {_FRONT_KEYS}, earlier AS previous_evaluations, coalesce(n, 0) AS n_kept, size - n_kept AS n_added,
        earlier_size - n_kept AS n_removed, n_added + n_removed = 0 AS unchanged
    FROM fronts LEFT JOIN shared USING ({_FRONT_KEYS}, earlier) WHERE earlier IS NOT NULL"""

REFERENCE_FRONT_UPDATE = f"""
    WITH pooled AS (
        SELECT problem, objectives, count(ref_id) > 0 AS in_reference, count(DISTINCT algorithm) AS n_algorithms
        FROM ({select_valid_rows("front_points")} UNION ALL BY NAME {select_valid_rows("reference_points")}) GROUP BY ALL)
    SELECT problem, row_number() OVER (PARTITION BY problem ORDER BY objectives) - 1 AS point_no, objectives,
        in_reference, n_algorithms
    FROM pooled b ANTI JOIN pooled a ON a.problem = b.problem AND {pareto_dominates("a.objectives", "b.objectives")}"""
