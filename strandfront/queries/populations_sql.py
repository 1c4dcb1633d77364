"""DuckDB reference SQL for the population queries that need no iterative algorithm."""

from strandfront.queries.inputs_sql import (
    A_DOMINATES_B,
    distance,
    is_finite_list,
    pareto_dominates,
    select_valid_rows,
)

_POPULATION_KEY = "problem, population_id"
_SOLUTION_KEY = f"solution_id, {_POPULATION_KEY}"
_HAS_VARIABLES = is_finite_list("variables", "n_variables")

_MEMBERS_CTES = f"""
    members AS MATERIALIZED ({select_valid_rows("solutions", "isfinite(violation)")}),
    wins AS MATERIALIZED (
        SELECT a.solution_id AS winner, b.solution_id AS loser
        FROM members a JOIN members b USING ({_POPULATION_KEY}) WHERE {A_DOMINATES_B})"""

_CROWDING_CTES = f"""
    RECURSIVE {_MEMBERS_CTES},
    chains AS (
        SELECT solution_id, 0 AS depth FROM members
        UNION SELECT loser, depth + 1 FROM chains JOIN wins ON winner = solution_id),
    ranked AS (
        SELECT * FROM members
        JOIN (SELECT solution_id, max(depth) AS front_rank FROM chains GROUP BY ALL) USING (solution_id)),
    shares AS (
        SELECT solution_id, axis, lead(x) OVER line - lag(x) OVER line AS gap,
            max(x) OVER front - min(x) OVER front AS span
        FROM (SELECT *, unnest(objectives) AS x, generate_subscripts(objectives, 1) AS axis FROM ranked)
        WINDOW front AS (PARTITION BY {_POPULATION_KEY}, front_rank, axis), line AS (front ORDER BY x, solution_id)),
    crowded AS (
        SELECT * FROM ranked JOIN (
            SELECT solution_id,
                list_sum(list(coalesce(IF(span = 0, gap, gap / span), 'Infinity') ORDER BY axis)) AS crowding
            FROM shares GROUP BY ALL) USING (solution_id))"""

_STRENGTH_CTES = """
    strengths AS (
        SELECT solution_id, count(loser) AS strength FROM members LEFT JOIN wins ON winner = solution_id GROUP BY ALL),
    sums AS (
        SELECT *,
            (SELECT coalesce(sum(strength), 0)::BIGINT FROM wins JOIN strengths ON solution_id = winner
                WHERE loser = s.solution_id) AS raw_fitness,
            (SELECT coalesce(sum(strength), 0)::BIGINT FROM wins JOIN strengths ON solution_id = loser
                WHERE winner = s.solution_id) AS gained
        FROM strengths s)"""

POPULATION_RANKS = f"""
    WITH {_CROWDING_CTES}
    SELECT {_SOLUTION_KEY}, front_rank, count(*) OVER (PARTITION BY {_POPULATION_KEY}, front_rank) AS front_size
    FROM ranked"""

CROWDING_DISTANCE = (
    f"WITH {_CROWDING_CTES} SELECT {_SOLUTION_KEY}, front_rank, crowding FROM crowded"
)

SELECT_RANK_CROWDING = f"""{CROWDING_DISTANCE}
    QUALIFY row_number() OVER (PARTITION BY {_POPULATION_KEY} ORDER BY front_rank, crowding DESC, solution_id) <= 100"""

DOMINANCE_PAIRS = f"""
    WITH {_CROWDING_CTES}
    SELECT a.solution_id AS id_a, b.solution_id AS id_b,
        CASE winner WHEN id_a THEN -1 WHEN id_b THEN 1 ELSE 0 END AS dominance,
        a.objectives = b.objectives AS same_objectives,
        coalesce(winner, CASE WHEN a.crowding > b.crowding THEN id_a WHEN a.crowding < b.crowding THEN id_b END)
            AS preferred_id
    FROM crowded a JOIN crowded b USING ({_POPULATION_KEY})
    LEFT JOIN wins ON least(winner, loser) = a.solution_id AND greatest(winner, loser) = b.solution_id
    WHERE a.solution_id < b.solution_id"""

STRENGTH_FITNESS = f"""
    WITH {_MEMBERS_CTES}, {_STRENGTH_CTES},
    nearest AS (
        SELECT a.solution_id, min({distance("a.objectives", "b.objectives")}) AS d
        FROM members a JOIN members b USING ({_POPULATION_KEY}) WHERE a.solution_id != b.solution_id
        GROUP BY a.solution_id)
    SELECT {_SOLUTION_KEY}, strength, raw_fitness, raw_fitness + coalesce(1 / (d + 2), 0) AS fitness
    FROM members JOIN sums USING (solution_id) LEFT JOIN nearest USING (solution_id)"""

NET_STRENGTH = f"""
    WITH {_CROWDING_CTES}, {_STRENGTH_CTES}
    SELECT {_SOLUTION_KEY}, front_rank = 0 AS undominated, gained - raw_fitness AS net_strength,
        IF(undominated, crowding, net_strength) AS fitness
    FROM crowded JOIN sums USING (solution_id)"""

EPSILON_DOMINANCE_COUNTS = f"""
    WITH members AS (
        SELECT *, least(violation, 0) AS level, list_transform(objectives, lambda x: x / 1.0075) AS favoured
        FROM ({select_valid_rows("solutions", "isfinite(violation)")}))
    SELECT a.solution_id, a.problem, a.population_id,
        count(*) FILTER (a.level > b.level OR (a.level = b.level AND {pareto_dominates("a.favoured", "b.objectives")}))
            AS n_beats,
        count(*) FILTER (b.level > a.level OR (a.level = b.level AND {pareto_dominates("b.favoured", "a.objectives")}))
            AS n_beaten_by,
        count(*) FILTER (a.favoured[1] < b.objectives[1]) AS n_beats_on_first
    FROM members a LEFT JOIN members b
        ON a.problem = b.problem AND a.population_id = b.population_id AND a.solution_id != b.solution_id
    GROUP BY a.solution_id, a.problem, a.population_id"""

DISTANCE_MATRIX = f"""
    WITH members AS (
        SELECT *, {_HAS_VARIABLES} AS complete
        FROM ({select_valid_rows("solutions", "isfinite(violation)")}) JOIN problems USING (problem))
    SELECT a.solution_id AS id_a, b.solution_id AS id_b,
        {distance("a.objectives", "b.objectives")} AS objective_distance,
        IF(a.complete AND b.complete, {distance("a.variables", "b.variables")}, NULL) AS variable_distance
    FROM members a JOIN members b USING ({_POPULATION_KEY}) WHERE a.solution_id < b.solution_id"""

NEAR_DUPLICATE_SOLUTIONS = f"""
    WITH designs AS (SELECT solutions.* FROM solutions JOIN problems USING (problem) WHERE {_HAS_VARIABLES})
    SELECT b.solution_id, problem, min(a.solution_id) AS duplicate_of, count(*) AS n_earlier
    FROM designs a JOIN designs b USING (problem)
    WHERE a.solution_id < b.solution_id AND {distance("a.variables", "b.variables")} < 1e-10
    GROUP BY ALL"""

DISTANCE_TO_BEST_FRONT = f"""
    WITH members AS ({select_valid_rows("solutions", f"isfinite(violation) AND {_HAS_VARIABLES}")}),
    best AS (
        SELECT b.* FROM members b
        ANTI JOIN members a ON a.problem = b.problem AND a.population_id = b.population_id AND {A_DOMINATES_B})
    SELECT a.solution_id, {_POPULATION_KEY}, b.solution_id AS member_id,
        {distance("a.variables", "b.variables")} AS distance
    FROM members a JOIN best b USING ({_POPULATION_KEY})
    QUALIFY row_number() OVER (PARTITION BY a.solution_id ORDER BY distance, member_id) = 1"""

TORUS_NEIGHBORS = f"""
    WITH placed AS (
        SELECT {_SOLUTION_KEY}, sqrt(count(*) OVER population)::BIGINT AS side,
            row_number() OVER (population ORDER BY solution_id) - 1 AS place
        FROM solutions WINDOW population AS (PARTITION BY {_POPULATION_KEY})
        QUALIFY side * side = count(*) OVER population),
    steps AS (SELECT *, unnest(['N', 'S', 'E', 'W', 'NE', 'NW', 'SE', 'SW']) AS direction FROM placed)
    SELECT a.solution_id, direction, b.solution_id AS neighbor_id, length(direction) = 2 AS diagonal
    FROM steps a JOIN placed b USING ({_POPULATION_KEY}, side)
    WHERE b.place // side = (a.place // side + side + ('S' IN direction)::INT - ('N' IN direction)::INT) % side
        AND b.place % side = (a.place + side + ('E' IN direction)::INT - ('W' IN direction)::INT) % side"""

FRONT_FILES_EXPORT = f"""
    SELECT {_POPULATION_KEY}, row_number() OVER (PARTITION BY {_POPULATION_KEY} ORDER BY solution_id) - 1 AS line_no,
        objectives, variables
    FROM ({select_valid_rows("solutions", _HAS_VARIABLES)})"""

TOLERANT_FRONTS = f"""
    WITH {_MEMBERS_CTES}
    SELECT {_SOLUTION_KEY} FROM members b ANTI JOIN members a
        ON a.problem = b.problem AND a.population_id = b.population_id AND {A_DOMINATES_B}
        AND (b.violation < 0 OR list_bool_or(list_transform(
            list_zip(a.objectives, b.objectives), lambda z: z[1] < least(z[2] / 1.0075, z[2] * 1.0075))))"""
