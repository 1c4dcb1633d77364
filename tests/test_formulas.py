"""Tests for evaluating and validating formula strings, and for the jobs that use them."""

import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from strandfront.cli import main
from strandfront.operators import scoring
from strandfront.queries.designs import score_by_formulas
from strandfront.sources.tables import read_table
from tests.brute_force import evaluate_formula
from tests.support import read_visible_files

POINTS = [(0.3, -2.0), (0.0, 7.0), (-1e-20, 1e30), (-2.5, 0.5)]


def random_formula(rng, depth):
    if depth == 0:
        return rng.choice(["x1", "x2", "0", "3", "0.25", ".5", "2.", "1e-3"])
    templates = [
        "{}+{}",
        "{} - {}",
        "{}*{}",
        "{}/{}",
        "({})",
        "-{}",
        "sqrt({})",
        "floor({})",
        "pow({},{})",
        "cos({})",
    ]
    return rng.choice(templates).format(
        random_formula(rng, depth - 1), random_formula(rng, rng.randrange(depth))
    )


def test_scoring_without_formulas_returns_no_rows(spark, awkward_tables):
    assert (
        scoring.with_scores(
            read_table(spark, awkward_tables, "candidates"), {}
        ).collect()
        == []
    )


def assert_valid_formula_problem_front(files, prefix, run_id):
    file_lines = (
        files[f"{prefix}{kind}.{run_id}"].splitlines() for kind in ("FUN", "VAR")
    )
    objectives, variables = (
        np.array([line.split() for line in lines], float) for lines in file_lines
    )
    assert objectives == pytest.approx(
        np.array([[a / b, math.sqrt(b) - a] for a, b in variables])
    )
    assert all(b / 10 <= a <= 12 and 0.5 <= b <= 80 for a, b in variables)


def test_commands_load_binary_encoded_problem_from_table(
    spark, awkward_tables, tmp_path
):
    def run_command(command, *arguments):
        return main(
            [command, awkward_tables, *map(str, arguments), f"{tmp_path}/{command}"]
        )

    assert run_command("random-search", "switches") == 2
    assert run_command("random-search", "--runs", 1, "--draws", 500, "coded") == 0
    assert_valid_formula_problem_front(
        read_visible_files(tmp_path / "random-search"), "", 0
    )
    assert run_command("evolve", "--population", 20, "--evaluations", 60) == 0
    assert_valid_formula_problem_front(
        read_visible_files(tmp_path / "evolve"), "coded/", 7
    )
    assert run_command("score-designs", "--best") == 0
    assert {"coded", "disc", "sphere"} <= set(
        pq.read_table(tmp_path / "score-designs")["problem"].to_pylist()
    )
