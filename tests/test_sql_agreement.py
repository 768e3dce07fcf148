"""Every job with a SQL statement returns the same rows as DuckDB running it."""

import pytest

from compare import diff, duckdb_rows
from devicetrends import jobs
from devicetrends.statements import duckdb_statements

STATEMENTS = duckdb_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_statement(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, STATEMENTS[name])
    assert df.columns == cols
    spark_only, duck_only = diff([tuple(r) for r in df.collect()], expected)
    assert spark_only == [] and duck_only == []
