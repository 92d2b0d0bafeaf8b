"""What a model would not know in the rows it is to score, and period labels."""

import pytest
from pyspark.sql import functions as F
from telpulse.plans.common import d
from telpulse.plans.labels import period_spine


def test_periods_with_an_event_are_never_negative(spark):
    day = lambda rows: spark.createDataFrame(rows, "ban long, day date")
    events = day([(1, d("2024-05-01")), (1, d("2024-04-30")), (1, d("2024-05-09")), (2, d("2024-06-01")), (None, d("2024-05-01")), (3, None)])
    seen = day([(1, d("2024-05-01")), (2, d("2024-05-01")), (2, d("2024-05-02")), (None, d("2024-05-01"))])
    weekly = period_spine(events, seen, "week", d("2024-04-01"), d("2024-05-31"))
    assert {tuple(r) for r in weekly.collect()} == {
        (1, d("2024-04-29"), 1, d("2024-04-30")), (1, d("2024-05-06"), 1, d("2024-05-09")), (2, d("2024-04-29"), 0, None)}
    to_score = period_spine(events, seen, "month", d("2024-05-01"), d("2024-05-01"))
    assert {tuple(r) for r in to_score.collect()} == {(1, d("2024-05-01"), 0, None), (2, d("2024-05-01"), 0, None)}
    assert period_spine(events.where(F.lit(False)), seen.where(F.lit(False)), "day", d("2024-04-01"), d("2024-05-31")).count() == 0
    with pytest.raises(ValueError):
        period_spine(events, seen, "year", d("2024-04-01"), d("2024-05-31"))
