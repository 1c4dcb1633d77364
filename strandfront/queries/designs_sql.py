"""DuckDB reference SQL for the candidate scoring queries."""

from strandfront.queries.inputs_sql import distance, undominated

_SCORED_CTE = """
    designs AS (
        SELECT candidate_id, problem, variables, variables[1] AS x1, variables[2] AS x2,
            1 + 9 * list_sum(variables[2:]) / 29 AS g,
            1 + list_sum(list_transform(variables[3:], lambda x: (x - 0.5) ^ 2)) AS r
        FROM candidates JOIN problems USING (problem)
        WHERE len(variables) = MAP {'convex': 30, 'broken': 30, 'sphere': 12, 'disc': 2, 'wedge': 2}[problem]
            AND list_bool_and(list_transform(
                list_zip(variables, lower_limits, upper_limits),
                lambda z: coalesce(z[1] BETWEEN z[2] AND z[3], false)))),
    scored AS MATERIALIZED (
        SELECT *,
            CASE problem
                WHEN 'convex' THEN [x1, g * (1 - sqrt(x1 / g))]
                WHEN 'broken' THEN [x1, g * (1 - sqrt(x1 / g) - (x1 / g) * sin(10 * pi() * x1))]
                WHEN 'sphere' THEN [
                    r * cos(x1 * pi() / 2) * cos(x2 * pi() / 2), r * cos(x1 * pi() / 2) * sin(x2 * pi() / 2),
                    r * sin(x1 * pi() / 2)]
                WHEN 'disc' THEN [2 + (x1 - 2) ^ 2 + (x2 - 1) ^ 2, 9 * x1 - (x2 - 1) ^ 2]
                ELSE [x1, (1 + x2) / nullif(x1, 0)] END AS objectives,
            CASE problem
                WHEN 'disc' THEN [1 - (x1 ^ 2 + x2 ^ 2) / 225, (3 * x2 - x1) / 10 - 1]
                WHEN 'wedge' THEN [x2 + 9 * x1 - 6, 9 * x1 - x2 - 1] END AS c,
            least(c[1], 0) + least(c[2], 0) AS violation
        FROM designs)"""

SCORE_CANDIDATES = f"""
    WITH {_SCORED_CTE}
    SELECT candidate_id, problem, objectives[1] AS f1, objectives[2] AS f2, objectives[3] AS f3 FROM scored"""

CONSTRAINT_VIOLATION = f"""
    WITH {_SCORED_CTE}
    SELECT candidate_id, problem, (c[1] < 0)::INT + (c[2] < 0)::INT AS n_violated, violation,
        violation = 0 AS feasible
    FROM scored WHERE c IS NOT NULL"""

SCORED_CANDIDATE_FRONT = f"""
    WITH {_SCORED_CTE},
    rivals AS (SELECT * FROM scored WHERE c IS NOT NULL AND objectives[2] IS NOT NULL),
    best AS ({undominated("rivals")})
    SELECT candidate_id, problem, objectives[1] AS f1, objectives[2] AS f2, violation
    FROM best b ANTI JOIN best a ON a.problem = b.problem AND a.candidate_id < b.candidate_id
        AND {distance("a.variables", "b.variables")} < 1e-10"""

DECODE_BINARY_REALS = """
    WITH digits AS (
        SELECT candidate_id, problem, unnest(string_split(bits, '')) AS digit, unnest(range(length(bits))) AS place
        FROM candidates JOIN problems USING (problem)
        WHERE encoding = 'binary_real' AND lower_limits IS NOT NULL AND upper_limits IS NOT NULL
            AND regexp_full_match(bits, '[01]+') AND length(bits) = 30 * n_variables),
    codes AS (
        SELECT candidate_id, problem, place // 30 + 1 AS i, sum(digit::BIGINT << (place % 30))::BIGINT AS code
        FROM digits GROUP BY ALL)
    SELECT candidate_id, (i - 1)::INT AS variable_no, code,
        lower_limits[i] + code * (upper_limits[i] - lower_limits[i]) / (2 ^ 30 - 1) AS decoded
    FROM codes JOIN problems USING (problem)"""

HAMMING_PAIRS = """
    WITH strings AS (
        SELECT *, length(bits) AS size, length(replace(bits, '0', ''))::INT AS ones
        FROM candidates WHERE regexp_full_match(bits, '[01]+'))
    SELECT a.candidate_id AS id_a, b.candidate_id AS id_b, batch_id, a.ones AS ones_a, b.ones AS ones_b,
        hamming(a.bits, b.bits)::INT AS distance, distance >= size // 4 AS may_mate
    FROM strings a JOIN strings b USING (batch_id, size) WHERE a.candidate_id < b.candidate_id"""

TOUR_LENGTHS = """
    WITH stops AS (
        SELECT candidate_id, problem, unnest(tour) AS here, unnest(list_append(tour[2:], tour[1])) AS there
        FROM candidates JOIN problems USING (problem)
        WHERE encoding = 'permutation' AND list_sort(tour) = range(len(sites)))
    SELECT candidate_id, problem,
        sum(floor(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) + 0.5))::BIGINT AS tour_length,
        row_number() OVER (PARTITION BY problem ORDER BY tour_length, candidate_id) = 1 AS is_shortest
    FROM (SELECT *, sites[here + 1] AS a, sites[there + 1] AS b FROM stops JOIN problems USING (problem))
    GROUP BY candidate_id, problem"""

ANTENNA_COVERAGE = """
    WITH plans AS (
        SELECT candidate_id, problem, bits, sites FROM candidates JOIN problems USING (problem)
        WHERE encoding = 'site_choice' AND regexp_full_match(bits, '[01]+') AND length(bits) = len(sites)),
    strips AS (
        SELECT candidate_id, greatest(ceil(site.x - 20), 0) AS low, least(floor(site.x + 20), 286) + 1 AS high,
            unnest(generate_series(ceil(site.y - 20)::INT, floor(site.y + 20)::INT)) AS y
        FROM (SELECT candidate_id, unnest(sites) AS site, unnest(string_split(bits, '')) AS digit FROM plans)
        WHERE digit = '1'),
    gains AS (
        SELECT candidate_id, greatest(0, high - greatest(low, max(high) OVER (
            PARTITION BY candidate_id, y ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS cells
        FROM strips WHERE y BETWEEN 0 AND 286)
    SELECT candidate_id, problem, length(replace(bits, '0', ''))::INT AS n_sites,
        coalesce(sum(cells), 0)::INT AS covered_cells, 100 - 100 * covered_cells / 82369 AS uncovered_pct,
        least(10 - uncovered_pct, 0) + least(60 - n_sites, 0) AS violation,
        (uncovered_pct > 10)::INT + (n_sites > 60)::INT AS n_violated
    FROM plans LEFT JOIN gains USING (candidate_id) GROUP BY candidate_id, problem, bits"""

ANTENNA_PLAN_FRONT = f"""
    WITH rivals AS (SELECT *, [n_sites, uncovered_pct] AS objectives FROM ({ANTENNA_COVERAGE}))
    SELECT * EXCLUDE (n_violated, objectives) FROM ({undominated("rivals")})"""

BIT_COUNTS = """
    SELECT candidate_id, problem, len(regexp_extract_all(bits, '1'))::INT AS n_ones, -n_ones AS objective,
        row_number() OVER (PARTITION BY problem ORDER BY objective, candidate_id) = 1 AS is_best
    FROM candidates JOIN problems USING (problem)
    WHERE encoding = 'binary' AND regexp_full_match(bits, '[01]*') AND length(bits) = n_variables"""
