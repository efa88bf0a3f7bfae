"""Every job that has reference SQL beside its code matches DuckDB running that SQL."""

from pathlib import Path

import pytest

import syncframe.plans
from oracle import assert_same, data_dir
from syncframe.catalog import JOBS

SQL_DIR = Path(syncframe.plans.__file__).parent
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_sql_file_names_a_job():
    assert CASES and all(name in JOBS for name in CASES)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, tables):
    base = data_dir(tables)
    assert_same(JOBS[name](spark, base), (SQL_DIR / f"{name}.sql").read_text(), base)
