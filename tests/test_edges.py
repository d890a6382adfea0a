"""Hand-built edge cases: decoding, stamping, report parameters and empty days.

Request bodies below are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import quote

from pyspark.sql import functions as F

from shoppulse.functions.timecols import local_date, local_hour, previous_day
from shoppulse.operators import collector as col
from shoppulse.operators import reports as rp
from shoppulse.operators.startups import startups
from shoppulse.plans import reports
from shoppulse.schemas import APP_POSTS

T0 = dt.datetime(2020, 3, 28, 3, 41, 13, 508000, tzinfo=dt.timezone.utc)


def _posts(spark, bodies):
    rows = [(i, "col-a", T0, T0 + dt.timedelta(seconds=1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, APP_POSTS)


def test_decoding_and_reasons(spark):
    bodies = [
        "logString=%7B%22a%22%3A1%7D",            # not a startup or event, no type
        "logString=5%",                           # cut escape
        "appkey=k1&logString=%7B%22type%22%3A%22Startup%22%7D",
        "logString=%7B%22type%22%3A%22startup%22%7D%E4%B8",   # cut UTF-8 sequence
        "payload=%7B%7D",                         # no logString field
        "logString=",                             # empty log
        "logString=%5B1%2C2%5D",                  # JSON array
        "logString={\"type\":\"event\",\"ext\":{\"n\":[1,2]},\"ts\":\"old\"}",
        "logString=%7B%22type%22%3A5%7D",         # type not a string
        "logString=%E4%B8%AD",                    # valid UTF-8 but not JSON
    ]
    got = {r.request_id: r for r in col.collect_rows(col.classify_logs(_posts(spark, bodies))).collect()}
    reasons = [got[i].reject_reason for i in range(len(bodies))]
    assert reasons == ["no_type", "bad_encoding", None, "bad_encoding", "no_log_field", "bad_json",
                       "not_object", None, "no_type", "bad_json"]
    assert got[2].topic == "event"
    stamped = json.loads(got[7].value)
    assert stamped == {"type": "event", "ext": {"n": [1, 2]}, "ts": 1585366873508}
    assert [got[i].archived for i in range(len(bodies))] == [True, False, True, False, False, False, False, True,
                                                            True, False]


def test_only_whole_json_objects_pass(spark):
    good = '{"type":"startup","mid":"a","uid":%s}'
    logs = [good % "1" + "}", good % "1" + '{"b":1}', good % "1" + " null", good % "1" + "]", good % "1" + ',"#end"] [',
            good % "1" + ',"#end"', "null", "  " + good % "10.0" + " ", good % ("1234567890" * 4 + "1234"), good % "7",
            '{"type":"event","type":"startup","mid":"b"}']
    posts = _posts(spark, ["logString=" + quote(x, safe="") for x in logs])
    got = {r.request_id: r.reject_reason for r in col.collect_rows(col.classify_logs(posts)).collect()}
    assert [got[i] for i in range(len(logs))] == ["bad_json"] * 6 + ["not_object"] + [None] * 4
    bound = {r.request_id: (r.mid, r.uid) for r in startups(posts).collect()}
    assert bound == {7: ("a", "10.0"), 8: ("a", "1234567890" * 4 + "1234"), 9: ("a", "7"), 10: ("b", None)}


def test_escapes_that_only_a_lenient_decoder_takes(spark):
    bodies = ["logString=%+1", "logString=%-0", "logString=%\uff11\uff12", "logString=%22\ufffd%22", "logString=%22%EF%BF%BD%22",
              "logString=%22%FF%22", "logString=%22a%2Bb+c%22", "logString", "a=1&logString=%225%22&logString=x", "logString=%225%22&b=%zz"]
    got = {r.request_id: (r.log, r.decode_reason) for r in col.decode_requests(_posts(spark, bodies)).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        (None, "bad_encoding"), (None, "bad_encoding"), (None, "bad_encoding"), ('"\ufffd"', None), ('"\ufffd"', None),
        (None, "bad_encoding"), ('"a+b c"', None), ("", None), ('"5"', None), ('"5"', None)]


def test_a_log_is_parsed_once(spark, capsys):
    col.classify_logs(_posts(spark, ["logString=%7B%7D"])).select("reject_reason", "archived").explain()
    assert capsys.readouterr().out.lower().count("parsejson") == 1


def test_local_time_columns(spark):
    df = spark.createDataFrame([(T0,)], "t timestamp")
    r = df.select(local_date("t").alias("d"), local_hour("t").alias("h"), local_hour("t", "UTC").alias("u")).first()
    assert (r.d, r.h, r.u) == ("2020-03-28", "11", "03")


def test_previous_day(spark):
    df = spark.createDataFrame([("2020-03-01",), ("2020-02-30",), ("x",)], "d string")
    assert [r.p for r in df.select(previous_day("d").alias("p")).collect()] == ["2020-02-29", None, None]


def test_report_parameters(spark, odd_dir):
    order = reports.realtime_hour(spark, odd_dir, "order").collect()
    order_amount = reports.realtime_hour(spark, odd_dir, "order_amount").collect()
    assert sorted(order) == sorted(order_amount) and order
    assert reports.realtime_hour(spark, odd_dir, "x").collect() == []
    assert reports.realtime_hour(spark, odd_dir, "dau", day="2026-02-30").collect() == []
    filled = reports.hourly_comparison_filled(spark, odd_dir, "dau", day="x").collect()
    assert len(filled) == 24 and all(r.today == 0 and r.yesterday == 0 for r in filled)
    assert reports.hourly_comparison_filled(spark, odd_dir, "x").collect() == []
    doc = json.loads(reports.hourly_json(spark, odd_dir, "dau", day="2030-01-01").first().json)
    assert doc == {"yesterday": {}, "today": {}}
    assert reports.hour_map(spark, odd_dir, "dau", day="2030-01-01").first().hours == {}


def test_empty_day_tiles(spark, odd_dir):
    tiles = {r.id: r.value for r in reports.realtime_total(spark, odd_dir, day="2030-01-01").collect()}
    assert tiles == {"dau": 0.0, "new_mid": 0.0, "order_amount": None}
    doc = json.loads(reports.totals_json(spark, odd_dir, day="2030-01-01").first().json)
    assert [t["id"] for t in doc] == ["dau", "new_mid", "order_amount"]
    assert "value" not in doc[2] and doc[0]["value"] == 0


def test_exact_money(spark):
    df = spark.createDataFrame([("2026-03-10", "01", 0.10), ("2026-03-10", "01", 0.20)],
                               "create_date string, create_hour string, a double")
    df = df.select("create_date", "create_hour", F.col("a").cast("decimal(18,2)").alias("total_amount"))
    from shoppulse.operators.orders import order_amount_total

    assert str(order_amount_total(df, "2026-03-10").first().order_amount) == "0.30"


def test_fill_hours_shape(spark):
    comp = spark.createDataFrame([("today", "08", 2.0), ("yesterday", "20", 1.0)], "day string, hour string, value double")
    rows = {r.hour: (r.today, r.yesterday) for r in rp.fill_hours(comp).collect()}
    assert len(rows) == 24 and rows["08"] == (2.0, 0.0) and rows["20"] == (0.0, 1.0)


def test_all_days_report_one_pass_equals_joins(spark, odd_dir):
    from shoppulse.operators import activity as act
    from shoppulse.operators import orders as od
    from shoppulse.plans.inputs import startups as daily_startups
    from shoppulse.plans.inputs import table

    keys = act.daily_first_ts(daily_startups(spark, odd_dir))
    dau = keys.groupBy(F.col("logdate").alias("date"), F.col("loghour").alias("hour")).agg(
        F.count(F.lit(1)).alias("value"))
    orders = od.order_amount_by_hour(od.latest_orders(table(spark, odd_dir, "order_changes"))).select(
        F.col("create_date").alias("date"), F.col("create_hour").alias("hour"), F.col("order_amount").alias("value"))
    dates = dau.select("date").union(orders.select("date")).distinct()
    by_joins = {tuple(r) for r in rp.hourly_report_all_days(dates, dau, orders).collect()}
    assert {tuple(r) for r in reports.hourly_report_all_days(spark, odd_dir).collect()} == by_joins
