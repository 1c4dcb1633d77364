"""DuckDB reference SQL for the trial queries that involve no random sampling or approximation."""

from strandfront.queries.inputs_sql import (
    A_DOMINATES_B,
    distance,
    is_finite_list,
    numbers,
    select_valid_rows,
    undominated,
)

_VALID_TRIALS_CTE = (
    f"usable AS MATERIALIZED ({select_valid_rows('trials', 'isfinite(violation)')})"
)
_ARCHIVE_MEMBERS_CTES = f"""{_VALID_TRIALS_CTE},
    members AS (SELECT problem, objectives, min(trial_id) AS trial_id FROM ({undominated("usable")}) GROUP BY ALL)"""


def _unnest_objectives(table: str) -> str:
    return f"""(
        SELECT *, min(x) OVER objective AS low, max(x) OVER objective AS high
        FROM (SELECT *, unnest(objectives) AS x, unnest(range(len(objectives)))::INT AS axis FROM {table})
        WINDOW objective AS (PARTITION BY problem, axis))"""


def _cells(table: str) -> str:
    bin_index = "IF(low = high, 0, greatest(ceil(32 * (x - low) / (high - low)) - 1, 0))::BIGINT"
    return f"""(
        SELECT trial_id, problem, sum({bin_index} << (5 * axis))::BIGINT AS cell
        FROM {_unnest_objectives(table)} GROUP BY ALL)"""


def _pairwise_distances(table: str) -> str:
    return f"""(
        SELECT a.trial_id, problem, b.trial_id AS other, {distance("a.objectives", "b.objectives")} AS d
        FROM {table} a JOIN {table} b USING (problem))"""


UNDOMINATED_TRIALS = f"WITH {_VALID_TRIALS_CTE} SELECT trial_id, problem, objectives, violation FROM ({undominated('usable')})"

SKYLINE_INCREMENTAL_MERGE = f"""
    WITH {_VALID_TRIALS_CTE}, dated AS (SELECT *, make_timestamp(epoch_us(logged_at))::DATE AS day FROM usable)
    SELECT b.trial_id, problem, b.day AS entered_on, min(a.day) FILTER ({A_DOMINATES_B}) AS left_on
    FROM dated a JOIN dated b USING (problem) GROUP BY b.trial_id, problem, b.day
    HAVING left_on IS NULL OR left_on > entered_on"""

DISTINCT_OBJECTIVE_VECTORS = f"""
    WITH {_VALID_TRIALS_CTE}
    SELECT min(trial_id) AS trial_id, problem, objectives, count(*) AS n_trials FROM usable GROUP BY ALL"""

TRIAL_ORDERINGS = f"""
    WITH {_VALID_TRIALS_CTE}
    SELECT trial_id, problem, objective_sum,
        row_number() OVER (PARTITION BY problem ORDER BY objectives, trial_id) AS pos_lexicographic,
        row_number() OVER (PARTITION BY problem ORDER BY objective_sum, trial_id) AS pos_sum,
        row_number() OVER (PARTITION BY problem ORDER BY violation DESC, objective_sum, trial_id)
            AS pos_feasible_first
    FROM (SELECT *, list_reduce(objectives, lambda total, x: total + x) AS objective_sum FROM usable)"""

NEAREST_DISTINCT_NEIGHBOR = f"""
    WITH {_VALID_TRIALS_CTE}
    SELECT trial_id, problem, best.other AS neighbor_id, best.d AS distance
    FROM (
        SELECT trial_id, problem, min({{d: d, other: other}}) FILTER (d > 0) AS best
        FROM {_pairwise_distances("usable")} GROUP BY ALL)"""

NEAREST_NEIGHBORS = f"""
    WITH {_VALID_TRIALS_CTE}
    SELECT trial_id, problem, arg_min(other, (d, other), 20) AS neighbor_ids, min(d, 20)[-1] AS radius
    FROM {_pairwise_distances("usable")} GROUP BY ALL"""

OBJECTIVE_EXTREMES = f"""
    WITH {_VALID_TRIALS_CTE}
    SELECT problem, axis AS objective_no, low AS min_value, min(trial_id) FILTER (x = low) AS best_id,
        high AS max_value, min(trial_id) FILTER (x = high) AS worst_id
    FROM {_unnest_objectives("usable")} GROUP BY ALL"""

GRID_DENSITY = f"""
    WITH {_VALID_TRIALS_CTE}
    SELECT problem, cell, count(*) AS n_trials, count(*) OVER (PARTITION BY problem) AS n_occupied,
        row_number() OVER (PARTITION BY problem ORDER BY n_trials DESC, cell) = 1 AS is_fullest
    FROM {_cells("usable")} GROUP BY problem, cell"""

CROWDING_ARCHIVE = f"""
    WITH {_ARCHIVE_MEMBERS_CTES},
    shares AS (
        SELECT *, lead(x) OVER line - lag(x) OVER line AS gap FROM {_unnest_objectives("members")}
        WINDOW line AS (PARTITION BY problem, axis ORDER BY x, trial_id))
    SELECT trial_id, problem,
        list_sum(list(coalesce(IF(low = high, gap, gap / (high - low)), 'Infinity') ORDER BY axis)) AS crowding
    FROM shares GROUP BY trial_id, problem
    QUALIFY row_number() OVER (PARTITION BY problem ORDER BY crowding DESC, trial_id) <= 100"""

STRENGTH_ARCHIVE = f"""
    WITH {_ARCHIVE_MEMBERS_CTES}
    SELECT trial_id, problem, coalesce(1 / (min(d) FILTER (other != trial_id) + 2), 0) AS fitness
    FROM {_pairwise_distances("members")} GROUP BY trial_id, problem
    QUALIFY row_number() OVER (PARTITION BY problem ORDER BY fitness, trial_id) <= 100"""

_LISTED_WEIGHTS_CTES = rf"""
    weight_lines AS (
        SELECT problem, n_objectives, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split_regex(weight_file, '\r\n|\r|\n') AS lines FROM problems)),
    listed AS (
        SELECT problem, (row_number() OVER (PARTITION BY problem ORDER BY line_no) - 1)::INT AS weight_no, w
        FROM (SELECT *, {numbers("line")} AS w FROM weight_lines) WHERE {is_finite_list("w", "n_objectives")})"""

WEIGHT_NEIGHBORHOODS = f"""
    WITH {_LISTED_WEIGHTS_CTES}
    SELECT problem, weight_no, row_number() OVER (own ORDER BY distance, neighbor_no)::INT AS place, neighbor_no,
        distance
    FROM (
        SELECT problem, a.weight_no, b.weight_no AS neighbor_no, {distance("a.w", "b.w")} AS distance
        FROM listed a JOIN listed b USING (problem))
    WINDOW own AS (PARTITION BY problem, weight_no) QUALIFY place <= count(*) OVER own // 10"""

BEST_BY_PREFERENCE = f"""
    WITH {_VALID_TRIALS_CTE}, {_LISTED_WEIGHTS_CTES},
    weights AS (
        SELECT * FROM listed WHERE len(w) != 2
        UNION ALL SELECT problem, i::INT, [i / 99, 1 - i / 99]
        FROM (SELECT problem, unnest(range(100)) AS i FROM problems WHERE n_objectives = 2)),
    ideals AS (
        SELECT problem, list(low ORDER BY axis) AS ideal
        FROM (SELECT DISTINCT problem, axis, low FROM {_unnest_objectives("usable")}) GROUP BY ALL),
    scores AS (
        SELECT problem, weight_no, trial_id, list_max(list_transform(
            list_zip(w, objectives, ideal), lambda z: IF(z[1] = 0, 0.0001, z[1]) * (z[2] - z[3]))) AS score
        FROM usable JOIN ideals USING (problem) JOIN weights USING (problem))
    SELECT problem, weight_no, arg_min(trial_id, (score, trial_id)) AS trial_id, min(score) AS score
    FROM scores GROUP BY ALL"""

NEAR_BEST_TRIALS = f"""
    WITH listed AS (
        SELECT trial_id, unnest(range(len(objectives)))::INT AS objective_no, problem, unnest(objectives) AS value
        FROM ({select_valid_rows("trials", "isfinite(violation)")}))
    SELECT *, min(value) OVER (PARTITION BY problem, objective_no) AS best_value, value = best_value AS is_best
    FROM listed QUALIFY is_best OR value / 1.0075::DOUBLE <= best_value"""
