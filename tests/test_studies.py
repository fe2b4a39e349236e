"""Study request date ranges."""

import datetime as dt

from curbscan.operators.studies import request_dates


def test_ranges_include_ends_pool_rows_and_skip_bad_ranges(spark):
    d = dt.date
    studies = spark.createDataFrame(
        [(1, "1", [(d(2024, 1, 1), d(2024, 1, 3)), (d(2024, 1, 2), d(2024, 1, 4))]),
         (1, "1", [(d(2024, 1, 10), d(2024, 1, 10))]),
         (1, "2", [(d(2024, 2, 5), d(2024, 2, 1)), (None, d(2024, 2, 1))]),
         (2, "1", [])],
        "id_projet int, no_demande string, dates_collecte array<struct<`from`:date,`to`:date>>")
    got = sorted((r.id_projet, r.no_demande, r.date_lecture) for r in request_dates(studies).collect())
    assert got == [(1, "1", d(2024, 1, k)) for k in (1, 2, 3, 4, 10)]
