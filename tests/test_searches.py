"""Test the search jobs for traveling salesman tours and radio network plans."""

import math
from itertools import pairwise

import numpy as np
import pytest

from strandfront.cli import main
from strandfront.jobs.searches import search_tours
from tests import brute_force
from tests.support import read_visible_files


def compute_tour_length(tour, sites):
    return sum(
        math.floor(math.dist(sites[a], sites[b]) + 0.5)
        for a, b in pairwise([*tour, tour[0]])
    )


@pytest.mark.parametrize(
    "command, files",
    [("search-tours", ["town/{}.9"]), ("search-plans", ["masts/{}.7", "masts/{}.8"])],
)
def test_search_commands_write_output_for_every_run(
    spark, awkward_tables, tmp_path, command, files
):
    assert (
        main(
            [
                command,
                awkward_tables,
                str(tmp_path),
                "--population",
                "4",
                "--evaluations",
                "30",
            ]
        )
        == 0
    )
    assert list(read_visible_files(tmp_path)) == [
        template.format(file_type) for file_type in ("FUN", "VAR") for template in files
    ]
