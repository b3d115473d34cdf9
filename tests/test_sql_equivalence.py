"""Check that every query with an exact result matches its DuckDB SQL in both types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from threshery.catalog import get_equivalent_sql, get_named_queries
from threshery.operators.joins import BROADCAST_LIMIT_SETTING

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]

NON_DEFAULT_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
CONFIG_SENSITIVE_QUERIES = [
    "crop_delivery_upsert",
    "crop_flag_shares",
    "crop_name_variants",
    "crop_peer_outliers",
    "crop_raw_load",
    "crop_review_merge",
    "crop_season_box_stats",
    "menu_correlation_matrix",
    "stream_daily_flag_counts",
    "stream_yield_alerts",
]


@pytest.fixture(scope="class")
def answers(request, spark):
    """Run the class's selected queries concurrently to save time and return futures by name."""
    session = spark.newSession()
    for key, value in request.cls.settings.items():
        session.conf.set(key, value)
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


class SqlEquivalenceBase:
    tables: str
    settings = {}

    def test_query_matches_its_sql(self, request, answers, name):
        data_dir = request.getfixturevalue(self.tables)
        assert_matches_sql(answers[name].result(), QUERIES[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnSampleTables(SqlEquivalenceBase):
    tables = "sample_dir"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnAwkwardTables(SqlEquivalenceBase):
    tables = "awkward_dir"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnEmptyTables(SqlEquivalenceBase):
    tables = "empty_dir"


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_QUERIES)
class TestWithUnusualSettings(SqlEquivalenceBase):
    tables = "awkward_dir"
    settings = NON_DEFAULT_SETTINGS
