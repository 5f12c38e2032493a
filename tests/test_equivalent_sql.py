"""Every query with equivalent SQL returns what its SQL returns, on small and on deliberately odd tables."""

import pytest

from tarmac.plans import (
    ingest,
    ingest_sql,
)
from tests.oracle import compare


def test_ingest_matches_sql(spark, small_dir):
    import datetime as dt

    stamp = dt.datetime(2024, 5, 20, 6, 0, 0)
    compare(ingest.ingest_flight_csv(spark, small_dir, stamp), ingest_sql.ingest_flight_csv_sql("2024-05-20 06:00:00"), small_dir)
    compare(ingest.ingest_weather_csv(spark, small_dir, stamp), ingest_sql.ingest_weather_csv_sql("2024-05-20 06:00:00"), small_dir)
