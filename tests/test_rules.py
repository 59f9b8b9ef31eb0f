"""Edge cases of the translation rules, on rows built here.

All records, texts and IDs below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from twinflow.functions import codes, html
from twinflow.functions.text import comment_text, description_text, remove_ws


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_issue_priority_codes(spark):
    got = one_col(spark, ["Low", "Medium", "High", "Urgent", "low", "Critical", "", None, " High"],
                  codes.issue_priority_code)
    assert got == [1, 3, 4, 5, 2, 2, 2, 2, 2]


def test_transition_codes(spark):
    got = one_col(spark, ["Pending", "Resolved", "Closed", "Open", " Pending", "CLOSED", None],
                  codes.transition_code)
    assert got == ["21", "31", "31", "11", "11", "11", "11"]


def test_ticket_status_codes(spark):
    got = one_col(spark, ["To Do", "In Progress", "Done", "done", "to do", "Done ", "", None],
                  codes.ticket_status_code)
    assert got == [2, 3, 5, 4, 4, 4, 4, 4]


def test_ticket_priority_codes(spark):
    got = one_col(spark, ["1", "2", "3", "0", "10000", "-4", "abc", "", None, "5\n", "2147483648", "2147483649", "-2147483648"],
                  codes.ticket_priority_code)
    assert got == [1, 1, 2, -1, 9999, -5, None, None, None, None, 2147483647, None, None]


def test_description_text(spark):
    cases = [
        ("<div style='x'>a</div><div>  Bare  </div>", "Bare"),
        ("<DIV>upper</Div>", "upper"),
        ("<div></div>\nsecond", ""),
        ("<div>line\nbreak</div>", "<div>line"),
        ("  first line  \nrest", "first line"),
        ("<div>a b</div> no newline", "<div>a b</div> no newline"),
        ("  untouched  ", "  untouched  "),
        ("<div>x　</div>", "x"),
        (None, None),
    ]
    got = one_col(spark, [c for c, _ in cases], description_text)
    assert got == [want for _, want in cases]


def test_comment_text_has_no_first_line_rule(spark):
    cases = [("<div> hi </div>", "hi"), ("line one\nline two", "line one\nline two"), (None, None),
             ("<div>\n</div>", "<div>\n</div>")]
    got = one_col(spark, [c for c, _ in cases], comment_text)
    assert got == [want for _, want in cases]


def test_remove_ws_is_idempotent(spark):
    names = ["a b c.png", " x\t.txt ", "../über  name", None]
    once = one_col(spark, names, remove_ws)
    assert once == ["abc.png", "x.txt", "../übername", None]
    assert one_col(spark, once, remove_ws) == once


def test_anchors(spark):
    desc = ("<p>x</p><!-- <a href='attachments/9'>hidden</a> -->"
            "<A HREF=\"https://h/helpdesk/attachments/11?x=1&amp;y=2\">my  file.png</A>"
            "<a href='https://h/kb/5'>guide</a>"
            "<script>var s = \"<a href='attachments/8'>no</a>\";</script>"
            "<a class=\"c\" href=\"https://h/attachments/12attachments/13\"> same.txt</a>"
            "<a href='https://h/attachments/12'>same.txt</a>")
    df = spark.createDataFrame([(desc,)], "d string")
    arr = df.select(F.posexplode(html.anchors(F.col("d"))).alias("pos", "a"))
    out = arr.select("pos", html.href(F.col("a")).alias("href")).select(
        "pos", "href", html.attachment_id(F.col("href")).alias("id"))
    got = [tuple(r) for r in out.orderBy("pos").collect()]
    assert got == [
        (0, "https://h/helpdesk/attachments/11?x=1&y=2", "11?x=1&y=2"),
        (1, "https://h/kb/5", None),
        (2, "https://h/attachments/12attachments/13", "12"),
        (3, "https://h/attachments/12", "12"),
    ]
    names = [r[0] for r in arr.orderBy("pos").select(html.anchor_name(F.col("a"))).collect()]
    assert names == ["myfile.png", "guide", "same.txt", "same.txt"]


def test_numeric_entities_in_href(spark):
    df = spark.createDataFrame([("<a href='x&#47;attachments&#x2F;7&amp;lt;'>n</a>",)], "d string")
    got = df.select(html.href(F.element_at(html.anchors(F.col("d")), 1))).first()[0]
    assert got == "x/attachments/7&lt;"
