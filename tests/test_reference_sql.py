"""Every job with reference SQL returns exactly what DuckDB computes from the SQL."""

import os

import duckdb
import pytest

from curbscan.plans import feeds, reference_sql, reports, roads, studies
from normalise import duck_rows, ordered, spark_rows

TABLES = ["plate_reads", "feed_a_raw", "feed_b_raw", "plate_registry", "road_segments", "studies",
          "open_data_pages", "side_swaps"]
JOBS = {**{n: getattr(m, n) for m in (feeds, reports, roads, studies) for n in dir(m) if not n.startswith("_")}}


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    got = ordered(spark_rows(JOBS[name](spark, folder)))
    want = ordered(duck_rows(_duck(folder), reference_sql.load(name)))
    assert len(got) == len(want)
    assert got == want
