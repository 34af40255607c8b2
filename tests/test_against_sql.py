"""Check each job that has reference SQL against the result of running that SQL in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from lumaframe import plans
from lumaframe.cli import JOBS
from lumaframe.schema import TABLE_SCHEMAS
from tests.support.tables import assert_same_rows, sql_settings

JOBS_WITH_SQL = sorted(
    path.stem for path in (Path(plans.__file__).parent / "sql").glob("*.sql")
)


def run_sql(sql: str, folder: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(plans.get_reference_sql(job), folder)
    assert expected
    assert_same_rows(JOBS[job](spark, folder), expected)


@pytest.mark.parametrize(
    "job", ["confusion_matrix", "cross_entropy_losses", "preview_predictions"]
)
def test_salted_joins_match_reference_sql(spark, odd, monkeypatch, job):
    monkeypatch.setattr("lumaframe.operators.grouping.HOT_KEY_ROWS", 3)
    with sql_settings(spark, autoBroadcastJoinThreshold="-1"):
        assert_same_rows(
            JOBS[job](spark, odd), run_sql(plans.get_reference_sql(job), odd)
        )
