"""Forecast accuracy on a held-out snapshot, and anomaly detection on an injected spike."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vidlake.functions import count_value
from vidlake.operators.forecast import growth_anomalies, view_forecast
from vidlake.operators.snapshots import day_rows
from vidlake.schemas import LANDING_DDL
from vidlake.sources.tables import landing


def test_forecast_beats_last_value_on_held_out_day(spark):
    land = landing(spark, os.path.join(data_dir(), "sf0.01"))
    last = land.agg(F.max("snapshot_date")).first()[0]
    history = land.where(F.col("snapshot_date") < last)
    truth = day_rows(land.where(F.col("snapshot_date") == last)).select(
        "video_id", count_value("viewCount").alias("actual")).where(F.col("actual").isNotNull())
    fc = view_forecast(history, horizon_days=1).where(F.col("forecast_date") == last)
    scored = fc.join(truth, "video_id")
    errs = scored.agg(
        F.avg(F.abs(F.col("forecast_views") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_views") - F.col("actual"))).alias("naive"),
        F.count("*").alias("n"),
    ).first()
    assert errs["n"] > 100
    assert errs["model"] < errs["naive"]


def test_forecast_of_single_point_is_flat(spark):
    rows = [("v0000000001", "t", "2026-01-01T00:00:00Z", "PT1M", "500", "1", "1", "UC" + "a" * 22,
             dt.date(2026, 9, 30), dt.datetime(2026, 9, 30, 3))]
    out = view_forecast(spark.createDataFrame(rows, LANDING_DDL)).first()
    assert out["forecast_views"] == 500 and out["points"] == 1


def test_forecast_is_for_the_day_after_the_tables_latest(spark):
    # Made-up videos: one gains 10 views a day and was last seen two days before the other.
    def row(video, day, views):
        return (video, "t", "2026-01-01T00:00:00Z", "PT1M", str(views), "1", "1", "UC" + "a" * 22,
                dt.date(2026, 9, day), dt.datetime(2026, 9, day, 3))

    rows = [row("v0000000001", day, 100 + 10 * day) for day in range(1, 29)] + [row("v0000000002", 30, 5)]
    out = {r["video_id"]: r for r in view_forecast(spark.createDataFrame(rows, LANDING_DDL)).collect()}
    assert {r["forecast_date"] for r in out.values()} == {dt.date(2026, 10, 1)}
    assert out["v0000000001"]["points"] == 28
    assert abs(out["v0000000001"]["forecast_views"] - (380 + 3 * 10)) <= 1


@pytest.mark.parametrize("published", ["2026-09-01T00:00:00Z", None])
def test_injected_spike_is_flagged(spark, published):
    # Made-up channel: 30 videos gaining about 100 views a day; one jumps by 50,000 on one day.
    rows = []
    for v in range(30):
        views = 1000
        for d in range(10):
            day = dt.date(2026, 9, 17) + dt.timedelta(days=d)
            views += 100 + (v % 7) + (d % 3)
            if v == 5 and d == 6:
                views += 50_000
            rows.append((f"vid{v:08d}", "t", published, "PT1M", str(views), "1", "1",
                         "UC" + "b" * 22, day, dt.datetime.combine(day, dt.time(3))))
    flagged = growth_anomalies(spark.createDataFrame(rows, LANDING_DDL)).collect()
    spikes = {(r["video_id"], r["snapshot_date"]) for r in flagged if r["direction"] == "spike"}
    assert ("vid00000005", dt.date(2026, 9, 23)) in spikes
    assert all(r["video_id"] == "vid00000005" for r in flagged)
