"""Odd anchors, references and JSON, each with its expected value; all input is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from twinflow.functions import html
from twinflow.functions import json as J
from twinflow.sources import sinks

HREFS = {
    '<a data-href="x" href="https://h/attachments/5">f</a>': ["https://h/attachments/5"],
    '<a title="a>b" href="u">f</a>': ["u"],
    "<a href='u'>one<a class=c href='v'>two</a>": ["u", "v"],
    '<a href="a&sol;b&AMP;c&amp;lt;&unknown;&">f</a>': ["a/b&c&lt;&unknown;&"],
    '<a href="&#xD800;&#0000000047;&#x0000000002F;&#0;&#99999999999;">f': ["�//��"],
    '<script>if(a<!--b){}</script><a href="x/attachments/1">f</a>': ["x/attachments/1"],
    '<p title="<!--">x</p><a href="u">f</a><!-- <a href="no">n</a> --><a href="v">g</a>': ["u", "v"],
    '<a title="<script>" href="u">f</a><SCRIPT src="a>b"><a href="no">n</a></Script ><a href="v">g</a><!-- <a href="no">': ["u", "v"],
    '<scripted><a href="u">f</a><!----><a href="v">g</a>': ["u", "v"],
    "<a>none</a><abbr>no</abbr>": [None],
    "<a " + "x " * 5000 + 'href="u">f</a>': ["u"],
}


def test_hrefs(spark):
    rows = spark.createDataFrame([(i, h) for i, h in enumerate(HREFS)], "i int, h string")
    found = rows.select("i", F.transform(html.anchors(F.col("h")), html.href).alias("hrefs")).orderBy("i").collect()
    assert [r.hrefs for r in found] == list(HREFS.values())


@pytest.mark.parametrize("payload, record_id", [
    ('{"id":"5"}', "5"), ('{"id":5}', "5"), ('{"id":12345678901234567890}', "12345678901234567890"), ('{"id":"5","l":[{"a":1}]}', "5"),
    ('{"id":"5","id":"6"}', "6"), ('{"id":5.0}', None), ('{"id":"5"} xyz', None), ('{"id":"7"}{"id":"8"}', None),
    ('{"id":"7"}, {"id":"8"}', None), ('{"id":"5"}]', None), ('{"id":"5"}}', None),
    ('{"id":"5"}] x y', None), ('{"id":"5"},"w":{"id":"6"}', None), ('{"id":1234567890123456789012345678901234567890}', "1234567890123456789012345678901234567890"), ('{"id":"5"', None), ("", None), (None, None)])
def test_only_one_whole_json_value_counts(spark, payload, record_id):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row = spark.createDataFrame([(payload,)], "p string").select(J.record_id(J.parse(F.col("p")), "$.id", F.col("p")).alias("r")).first()
    assert row.r == record_id


@pytest.mark.parametrize("value, text", [
    ('{"b":1,"a":2}', '{"b":1,"a":2}'), ("1.50", "1.50"), ("1e3", "1e3"), ("-12", "-12"), ('"1.50"', "1.50"), ('"[x"', "[x"), ("true", "true"),
    ("null", None), ("0.1000000000000000000000000000000000000000000001", "0.1000000000000000000000000000000000000000000001")])
def test_values_as_written(spark, value, text):
    payload = f'{{"k 7": "a\\" 9", "s": {value}, "t": -3.10}}'
    row = spark.createDataFrame([(payload,)], "p string").select(J.text(J.parse(F.col("p")), "$.s", F.col("p")).alias("t")).first()
    assert row.t == text


def test_a_text_is_looked_up_once(spark):
    """Each further look-up in the plan is for values that may not be written as they were."""
    rows = spark.createDataFrame([("{}",)], "p string").select(J.parse(F.col("p")).alias("v"), "p")
    plan = rows.select(J.text(F.col("v"), "$.s", F.col("p")).alias("t"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("$.s, StringType") == 2  # the value, and numbers as written


def test_a_batch_without_rows_replaces_the_last_one(spark, scratch):
    rows = spark.createDataFrame([(1,)], "a int")
    assert sinks.write_batch(rows, f"{scratch}/t", 0).count() == 1
    assert sinks.write_batch(rows.where("a > 1"), f"{scratch}/t", 0).count() == 0


def test_payloads_are_one_value_each(spark):
    """Made-up payloads, some with the number that marks their end while they are parsed."""
    end = J._END
    valid = ["1", ' {"a": [1, 2]} ', '"]"', end, f'{{"a": {end}}}', f'[1, {end}]', "null"]
    broken = ["", " ", "1,", "1, 2", "1] 2", "1} 2", "[1", '"a', "1] [2", f"1, {end}", f"1, {end}] 2", f"1,{end}.0]", '1, "v": 2', "1}, {2"]
    rows = spark.createDataFrame([(t,) for t in valid + broken + [None]], "t string")
    got = {r.t for r in rows.select("t", J.parse(F.col("t")).isNotNull().alias("ok")).where("ok").collect()}
    assert got == set(valid)
