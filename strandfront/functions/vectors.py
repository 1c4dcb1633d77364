"""Expressions over ``array<double>`` columns."""


def is_finite(value: str) -> str:
    """Check whether a value is finite. False for NaN, which Spark orders above infinity; null for null input."""
    return f"(abs({value}) < double('Infinity'))"


def is_finite_vector(vector: str, length: str) -> str:
    """Check that an array has exactly ``length`` elements, all finite. Never null."""
    # With no match, array_contains returns null if the array contains a null, so these checks also reject nulls.
    all_finite = " AND ".join(
        f"NOT array_contains({vector}, double('{x}'))"
        for x in ("NaN", "Infinity", "-Infinity")
    )
    return f"((array_size({vector}) = {length} AND {all_finite}) IS TRUE)"


def is_within_bounds(vector: str, low: str, high: str) -> str:
    """Check that an array has the same length as its bounds and lies within them, inclusive. Never null."""
    in_bounds = f"transform({vector}, (_x, _i) -> _x >= get({low}, _i) AND _x <= get({high}, _i))"
    return f"((array_size({vector}) = array_size({low}) AND forall({in_bounds}, _ok -> _ok)) IS TRUE)"


def vector_sum(vector: str) -> str:
    """Sum the elements from left to right."""
    return f"aggregate({vector}, 0D, (_sum, _x) -> _sum + _x)"


def distance(a: str, b: str) -> str:
    """Compute the Euclidean distance between two vectors."""
    squared_diffs = f"zip_with({a}, {b}, (_a, _b) -> (_a - _b) * (_a - _b))"
    return f"sqrt({vector_sum(squared_diffs)})"


def negate_vector(vector: str) -> str:
    """Negate each element, which converts minimisation to maximisation."""
    return f"transform({vector}, _x -> -_x)"


def scaled(vector: str, low: str, high: str) -> str:
    """Min-max scale each element as (x - low) / (high - low), yielding null where the bounds are equal."""
    return f"transform({vector}, (_x, _i) -> try_divide(_x - {low}[_i], {high}[_i] - {low}[_i]))"


def grid_cell(vector: str, low: str, high: str, bisections: int) -> str:
    """Compute a point's grid cell index, with each dimension bisected ``bisections`` times.

    Boundary values fall in the lower cell. The first coordinate is the least significant.
    """
    grid_position = (
        f"try_divide({2**bisections} * (_x - {low}[_i]), {high}[_i] - {low}[_i])"
    )
    digits = f"transform({vector}, (_x, _i) -> shiftleft(greatest(ceil({grid_position}) - 1, 0), {bisections} * _i))"
    return (
        f"IF(size({vector}) * {bisections} > 63, raise_error('the grid has more than 2^63 cells'), "
        f"aggregate({digits}, 0L, (_sum, _digit) -> _sum + _digit))"
    )
