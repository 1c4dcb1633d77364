"""Compare every deterministic query with its reference SQL or, if it has none, a brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from strandfront.plans.limits import settings
from strandfront.queries import counting_sql, sequences_sql, traffic_sql, trials_sql
from strandfront.queries.catalog import QUERIES
from tests import expected
from tests.support import TINY_LIMITS, assert_same_rows, run_sql, collect_tuples

# A query's reference SQL is the constant with the same name in uppercase, except for these queries.
SHARED_SQL = {
    "kmer_count_stream": sequences_sql.KMER_COUNTS_PER_FILE,
    "word_count_stream": counting_sql.WORD_COUNT,
    "traffic_windows_upsert": traffic_sql.TRAFFIC_WINDOWS,
    "traffic_windows_stream": traffic_sql.TIMELY_WINDOWS,
    "skyline_stream": trials_sql.UNDOMINATED_TRIALS,
}


def iter_exact_queries():
    for name, query in QUERIES.items():
        sql_module = import_module(f"{query.__module__}_sql")
        if (
            truth := getattr(sql_module, name.upper(), None)
            or SHARED_SQL.get(name)
            or getattr(expected, name, None)
        ):
            yield pytest.param(query, truth, id=name)


def check(spark, folder, query, truth):
    result_df = query(spark, folder)
    if isinstance(truth, str):
        columns, expected_rows = run_sql(folder, truth)
        assert result_df.columns == columns
    else:
        expected_rows = list(truth(folder))
    assert_same_rows(collect_tuples(result_df), expected_rows)
    return expected_rows


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_tables, awkward_tables):
    """Yield a future for each selected test case. Tiny Spark jobs mostly wait, so queries run concurrently."""
    tiny_limits_session = spark.newSession()
    inputs = {
        "sample": (spark, sample_tables),
        "awkward": (tiny_limits_session, awkward_tables),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with settings(tiny_limits_session, TINY_LIMITS):
        yield {
            (case["tables"], case["query"]): pool.submit(
                check, *inputs[case["tables"]], case["query"], case["truth"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, truth", list(iter_exact_queries()))
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_reference(outcomes, tables, query, truth):
    """The edge-case ("awkward") tables run under limits their skewed groups exceed and must yield rows for every query."""
    rows = outcomes[tables, query].result()
    assert rows or tables == "sample"
