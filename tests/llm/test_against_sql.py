import shutil
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lumaframe.llm import jobs
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag

JOBS_WITH_SQL = sorted(
    path.stem for path in (Path(jobs.__file__).parent / "sql").glob("*.sql")
)


@pytest.fixture(scope="module")
def tables(small, tmp_path_factory) -> str:
    """The sample tables, with edge-case rows appended to ``documents`` and ``benchmark``."""
    tables_dir = tmp_path_factory.mktemp("text tables")
    edge_case_items = [
        (1000, None),
        (1001, "..."),
        (1002, "ONE"),
        (1003, "without an id"),
        (None, "id"),
    ]
    for name, edge_case_rows in (
        ("documents", EDGE_CASE_DOCUMENTS),
        ("benchmark", edge_case_items),
    ):
        base_table = pq.read_table(f"{small}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, r)) for r in edge_case_rows],
            base_table.schema,
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            tables_dir / f"{name}.parquet",
        )
    shutil.copy(f"{small}/conversations.parquet", tables_dir)
    return str(tables_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, tables, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = conn.sql(jobs.equivalent_sql(job))
        result = getattr(jobs, job)(spark, tables)
        assert result.columns == expected.columns
        assert bag(result) == Counter(expected.fetchall())
