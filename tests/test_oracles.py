"""Every job with an SQL statement of its result matches it on the stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck
from tests.oracle_pairs import PAIRS

# Zero-filled outputs grow with the time span (millions of rows even on small
# tables): their non-zero rows are compared exactly, the zero rows by count.
LONG_OUTPUTS = {
    "sliding_prefix_count_job": "count",
    "sliding_sum_filled_job": "total",
    "sliding_line_count_job": "lines",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_its_sql(spark, data_root, folder, job, sql, ordered):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    df = job(spark, tables)
    value = LONG_OUTPUTS.get(job.__name__)
    if value:
        assert df.count() == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        df = df.where(F.col(value) != 0)
        sql = f"SELECT * FROM ({sql}) WHERE {value} <> 0"
    got = [tuple(r) for r in df.collect()]
    want = con.execute(sql).fetchall()
    assert diff(got, want, ordered) is None, diff(got, want, ordered)
