"""Deterministic pseudorandom numbers derived from a seed and a row's values.

Unlike ``rand()``, the results are reproducible regardless of partitioning or task
retries.
"""


def random_bits(seed: int, *key_exprs: str) -> str:
    """Hash the seed and the SQL expressions ``key_exprs`` to a pseudorandom 64-bit integer."""
    return f"xxhash64({', '.join([f'{seed}L', *key_exprs])})"


def uniform(seed: int, *key_exprs: str) -> str:
    """Sample a double uniformly from [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, *key_exprs)}, 11) / {2**53}D)"


def random_int_below(bound: str, seed: int, *key_exprs: str) -> str:
    """Sample an integer uniformly from [0, ``bound``)."""
    return f"pmod({random_bits(seed, *key_exprs)}, {bound})"
