"""Check that each query with a reference SQL statement returns the same result as that SQL."""

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

import binledger
from binledger.catalog import all_jobs
from binledger.plain_sql import plain_sql
from tests.ahead import precompute_cases
from tests.sites import to_multiset, connect_duckdb, write_site

QUERIES = {name: job for name, job in all_jobs().items() if plain_sql(job)}

# Maps each query that guarantees row order to the columns used to verify it.
SORT_KEYS = {
    "monthly_bills": ["id"],
    "company_debt": ["id"],
    "company_profiles": ["id"],
    "unpaid_bills": ["id", "date"],
    "pickup_frequency": ["count_of_dumps"],
    "cost_share": ["part", "name"],
    "cost_share_strict": ["part", "name"],
    "bill_change": ["difference"],
    "bill_change_strict": ["difference"],
    "top_workshop_tenants": ["short_name"],
    "workshop_directory": ["short_name", "number"],
    "workshop_volumes": ["total"],
    "largest_debtors": ["debt", "id"],
}


@pytest.fixture(scope="module")
def sites(data_dir, awkward, tmp_path_factory):
    empty_site = write_site(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward,
        "empty": empty_site,
    }


@pytest.fixture(scope="module")
def results(request, spark, sites):
    """Run the queries, disabling auto-broadcast on the edge-case site to test large-table plans."""

    def run(name, site_name):
        session = spark.newSession()
        if site_name == "awkward":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return QUERIES[name](session, sites[site_name]).toArrow()

    yield from precompute_cases(request, test_query_matches_its_sql, run)


def get_schema_string(arrow_table):
    return from_arrow_schema(
        arrow_table.schema, prefer_timestamp_ntz=True
    ).simpleString()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("site_name", ["sample", "awkward", "empty"])
def test_query_matches_its_sql(results, sites, name, site_name):
    actual = results(name=name, site_name=site_name)
    expected = (
        connect_duckdb(sites[site_name]).sql(plain_sql(QUERIES[name])).to_arrow_table()
    )
    assert get_schema_string(actual) == get_schema_string(expected)
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())
    sort_cols = SORT_KEYS.get(name, [])
    assert (
        actual.select(sort_cols).to_pylist() == expected.select(sort_cols).to_pylist()
    )


def test_every_sql_file_has_a_matching_query():
    sql_files = Path(binledger.__file__).parent.glob("*/sql/*.sql")
    packages = {job.__module__.split(".")[1] for job in all_jobs().values()}
    assert {path.stem for path in sql_files if path.parts[-3] in packages} == set(
        QUERIES
    )
