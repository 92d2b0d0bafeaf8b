"""Column functions on rows the test builds."""

import datetime as dt

from telpulse.functions import business_date


def test_business_date_crosses_midnight_in_zone(spark):
    rows = [(dt.datetime(2024, 6, 1, 3, 30),), (dt.datetime(2024, 6, 1, 12, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(business_date("ts", "America/Toronto", 1)).collect()]
    # 03:30 UTC is still May 31 in Toronto; one day of lag on top
    assert got == [dt.date(2024, 5, 30), dt.date(2024, 5, 31), None]
