"""Each report against its reference SQL (DuckDB) on the table copy with odd rows:
NULLs, repeated rows, repeated keys and junk text."""

from __future__ import annotations

import pytest

from ordercraft.plans import jobs, learned, reports
from ordercraft.plans.sql import reference_sql
from ordercraft.streaming import jobs as streaming
from tests.compare import diff_rows, duckdb_rows

STATEMENTS = reference_sql()


def job(name):
    for module in (reports, jobs, streaming, learned):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    columns, want = duckdb_rows(folder, STATEMENTS[name])
    df = job(name)(spark, folder)
    assert df.columns == columns
    problems = diff_rows([tuple(r) for r in df.collect()], want)
    assert not problems, "\n".join(problems)
