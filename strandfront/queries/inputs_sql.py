"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations that tests compare results against, so they favor simplicity over scalability.
"""

WHITE_SPACE = r"[\t-\r ]"
DECIMAL = (
    rf"{WHITE_SPACE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WHITE_SPACE}*"
)


def number(text: str) -> str:
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def numbers(line: str) -> str:
    return rf"list_transform(regexp_extract_all({line}, '[^\t-\r ]+'), lambda token: {number('token')})"


def is_finite_list(vector: str, length: str) -> str:
    return f"(len({vector}) = {length} AND len(list_filter({vector}, lambda x: isfinite(x))) = {length})"


def distance(a: str, b: str) -> str:
    return f"sqrt(list_sum(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2]))))"


def pareto_dominates(a: str, b: str) -> str:
    return f"({a} != {b} AND list_bool_and(list_transform(list_zip({a}, {b}), lambda z: z[1] <= z[2])))"


def select_valid_rows(table_name: str, condition: str = "true") -> str:
    return f"""
        SELECT DISTINCT {table_name}.* FROM {table_name} JOIN problems USING (problem)
        WHERE {is_finite_list("objectives", "n_objectives")} AND {condition}"""


# Constrained dominance predicate: true if row a dominates row b.
A_DOMINATES_B = f"""(
    (b.violation < 0 AND b.violation < a.violation)
    OR (a.violation >= 0 AND b.violation >= 0 AND {pareto_dominates("a.objectives", "b.objectives")}))"""


def undominated(table_name: str) -> str:
    return f"SELECT b.* FROM {table_name} b ANTI JOIN {table_name} a ON a.problem = b.problem AND {A_DOMINATES_B}"
