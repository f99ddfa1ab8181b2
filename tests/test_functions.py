"""Column functions on hand-built rows, including the odd ones."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidlake.functions import (
    canonical_handle,
    count_value,
    duration_seconds,
    has_path,
    json_object,
    text_at,
    with_duration_parts,
)
from vidlake.operators.staging import keep_time_only, stage_wide

DURATIONS = [
    ("PT11H48M40S", 11, 48, 40, 42520),
    ("PT3M14S", 0, 3, 14, 194),
    ("PT34S", 0, 0, 34, 34),
    ("PT2H", 2, 0, 0, 7200),
    ("PT1H5S", 1, 0, 5, 3605),
    ("PT90M", 0, 90, 0, 5400),
    ("PT007S", 0, 0, 7, 7),
    ("PT0S", 0, 0, 0, 0),
    ("PT", 0, 0, 0, 0),
    ("PTjunk", 0, 0, 0, 0),
    ("PT1.5S", 0, 0, 5, 5),
    ("PT-5S", 0, 0, 5, 5),
    ("PT5S3M", 0, 3, 5, 185),
    ("PT1M2M", 0, 1, 0, 60),
    ("PT596524H", 596524, 0, 0, 2147486400),
    ("PT١٢S", 0, 0, 0, 0),  # non-ASCII digits do not count
]
DROPPED = ["P0D", "P1DT2H", "P1M", "pt3m", " PT3M", "", None]


def test_duration_parts(spark):
    df = spark.createDataFrame([(d[0],) for d in DURATIONS], "duration string")
    got = {r[0]: tuple(r[1:]) for r in with_duration_parts(df).collect()}
    for text, h, m, s, total in DURATIONS:
        assert got[text] == (h, m, s, total), text


def test_time_only_filter(spark):
    df = spark.createDataFrame([(d,) for d in DROPPED + ["PT1M"]], "duration string")
    assert [r[0] for r in keep_time_only(df).collect()] == ["PT1M"]


def test_digit_run_beyond_bigint_fails(spark):
    df = spark.createDataFrame([("PT99999999999999999999S",)], "duration string")
    with pytest.raises(Exception):
        df.select(duration_seconds("duration")).collect()


def test_total_overflow_fails_even_without_ansi(spark):
    df = spark.createDataFrame([("PT9999999999999999H",)], "duration string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="exceeds BIGINT"):
            df.select(duration_seconds("duration")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_staging_is_one_stage_without_python(spark):
    df = spark.createDataFrame([("v", "PT1M")], "video_id string, duration string")
    plan = stage_wide(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 10**6), st.integers(0, 10**6),
       st.booleans(), st.booleans(), st.booleans())
def test_format_then_parse(spark, h, m, s, with_h, with_m, with_s):
    text = "PT" + (f"{h}H" if with_h else "") + (f"{m}M" if with_m else "") + (f"{s}S" if with_s else "")
    row = with_duration_parts(spark.createDataFrame([(text,)], "duration string")).first()
    hh, mm, ss = (h if with_h else 0), (m if with_m else 0), (s if with_s else 0)
    assert (row["hours"], row["minutes"], row["seconds"]) == (hh, mm, ss)
    assert row["total_seconds"] == hh * 3600 + mm * 60 + ss


def test_counters(spark):
    vals = ["0", "123", None, "", "12a", "-5", "1.0", " 7", "12\n", "٣", "99999999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r[0] for r in df.select(count_value("c")).collect()]
    assert got == [0, 123, None, None, None, None, None, None, None, None, None]


def test_canonical_handle(spark):
    vals = ["@TealKettle", "tealkettle", "  @TEALKETTLE ", "@@twice", "\tÉcole\n"]
    df = spark.createDataFrame([(v,) for v in vals], "h string")
    assert [r[0] for r in df.select(canonical_handle("h")).collect()] == [
        "tealkettle", "tealkettle", "tealkettle", "@twice", "école"]


def test_json_presence_and_text(spark):
    bodies = [
        json.dumps({"items": [{"id": "a", "snippet": {"title": None}, "statistics": {}}]}),
        json.dumps({"items": [{"id": "b", "snippet": {}}]}),
        "[1, 2]",
        '{"cut": ',
        None,
        '  \n{"n": 5}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("v", json_object("body"))
    first = F.get(F.try_variant_get(F.col("v"), "$.items", "array<variant>"), 0)
    rows = df.select(
        F.col("v").isNotNull().alias("obj"),
        has_path(first, "$.snippet.title").alias("title_present"),
        text_at(first, "$.snippet.title").alias("title"),
        has_path(first, "$.statistics").alias("stats_present"),
        text_at(first, "$.statistics.viewCount").alias("views"),
        text_at(F.col("v"), "$.n").alias("n"),
    ).collect()
    assert [r["obj"] for r in rows] == [True, True, False, False, False, True]
    assert (rows[0]["title_present"], rows[0]["title"], rows[0]["stats_present"], rows[0]["views"]) == (
        True, None, True, None)
    assert (rows[1]["title_present"], rows[1]["stats_present"]) == (False, False)
    assert rows[5]["n"] == "5"


def test_text_after_the_json_object_is_malformed(spark):
    # Made-up bodies: whole objects first, then objects followed by more text.
    good = ['{"a":1}', ' {"a":[1,"]"]} \n', "{}"]
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},2] x', '{"a":1},']
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    got = {r[0]: r[1] for r in df.select("body", json_object("body").isNotNull()).collect()}
    assert [got[b] for b in good + bad] == [True] * len(good) + [False] * len(bad)
