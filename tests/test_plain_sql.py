"""Check that every query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stowage.commands import COMMANDS
from stowage.plain_sql import get_equivalent_sql
from stowage.session import derive_session
from tests.checking import MANY_TASKS_SETTINGS, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each mostly waits on Spark."""

    def compare(session, query, root):
        assert_matches_sql(query(session, root), query, root)

    sessions = {
        "sample": spark,
        "awkward": derive_session(spark, MANY_TASKS_SETTINGS),
        "empty": spark,
    }
    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            if item.module is request.module:
                name, tables = (
                    item.callspec.params["name"],
                    item.callspec.params["tables"],
                )
                root = request.getfixturevalue(f"{tables}_root")
                futures[name, tables] = pool.submit(
                    compare, sessions[tables], COMMANDS[name], root
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, query in COMMANDS.items() if get_equivalent_sql(query)]
)
def test_query_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
