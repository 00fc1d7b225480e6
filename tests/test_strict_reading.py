"""Only well-formed JSON objects are read, and instants do not depend on the machine's time zone."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import functions as F

from tillstream.functions.payload import field_text, is_json_object, parse_fields
from tillstream.functions.temporal import instant_literal


def test_malformed_payloads_are_no_objects(spark):
    # Payloads made up for this test.
    good = ['{"id":"a"}', ' {"id":"a"} \n', '{"id":"a","x":{"y":[1]}}']
    bad = ["{'id':'a'}", '{"id":"a"} {"x":1}', '{"id":"a"} junk}', '{"id":"a","x":NaN}', '{"id":"a"', "[1]", '"a"', "null", "", None]
    bad += ['{"id":"a"},"v":{"id":"b"}', '{"id":"a"},{"id":"b"}', '{"id":"a"},', '{"x":1}],[{"id":"a"}', '{"id":"a"}]']
    rows = spark.createDataFrame([(text, text in good) for text in good + bad], "payload string, good boolean")
    parsed = rows.withColumn("p", parse_fields(F.col("payload"), ["id"]))
    for row in parsed.select("payload", "good", is_json_object(F.col("p")).alias("read"), field_text(F.col("p.id")).alias("id")).collect():
        assert row.read == row.good, row.payload
        assert row.id == ("a" if row.good else None)


def test_instants_are_utc_on_any_machine(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        text = spark.range(1).select(instant_literal(datetime(2024, 1, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2024-01-01 00:00:00"
