"""Dirty calendar input that must neither fail a load nor lose events, and models on odd months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from macrolake.functions.text import decode_entities
from macrolake.functions.times import eastern_wall_time
from macrolake.operators import calendar, reports


@pytest.mark.parametrize("text, expected", [
    ("&#x24;5 &#x5c; &#36;", "$5 \\ $"), ("&#9999999; &#xD800; &#0;", "\ufffd \ufffd \ufffd"), ("&#38;lt;", "&lt;"),
    ("&amp;lt; &lt;", "&lt; <"), ("&#0000000065; &#x0000041;", "A A"), ("A & B &unknown; &", "A & B &unknown; &"),
    ("", ""), (None, None)])
def test_entities_are_decoded_once(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(decode_entities(F.col("t")).alias("t")).first()
    assert row["t"] == expected


def test_pages_are_decoded_as_a_whole(spark):
    bodies = [('{"days":[]}', "json"), ('{"days":[]}{"days":[{"events":[{"id":1}]}]}', "failed"),
              ("{'days':[]}", "failed"), ("x = {days:[],};", "repaired"), ("", "failed"), ("[1] 2", "failed")]
    pages = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(bodies)], "page_id long, body string")
    got = {r["page_id"]: r["method"] for r in calendar.decode_pages(pages).collect()}
    assert got == {i: method for i, (_, method) in enumerate(bodies)}


def test_time_labels_end_the_text_and_any_space_divides_it(spark):
    rows = [("Mar 5, 2024", "8:30am", True), ("Mar 5, 2024", "8:30am\n", False), ("Mar\u00a05, 2024", "8:30am", True)]
    got = spark.createDataFrame(rows, "d string, l string, ok boolean").select(
        eastern_wall_time(F.col("d"), F.col("l")).isNotNull().alias("found"), "ok").collect()
    assert all(r["found"] == r["ok"] for r in got)


def test_samples_do_not_depend_on_partitions(spark):
    kinds = "struct<" + ", ".join(f"{c}: string" for c in reports.POINT_COLUMNS) + ">"
    gold = spark.range(2000).select(F.from_json(F.to_json(F.struct(*[
        (F.col("id") % 700).cast("string").alias(c) for c in reports.POINT_COLUMNS])), kinds).alias("r")).select("r.*")
    one, many = (sorted(map(tuple, reports.sampled_gold_points(gold.repartition(n), 0.1).collect())) for n in (1, 7))
    assert one == many and 100 < len(one) < 300
