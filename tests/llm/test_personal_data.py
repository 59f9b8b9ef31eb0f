"""Personal data by form against plain regular expressions, and identifiers by context."""

from __future__ import annotations

import hashlib
import random
import re

from helpers_llm import SCHEMA, table
from twinflow.llm.personal_data import pattern_uses, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_forms_equal_plain_patterns(spark):
    """Random strings of the characters that matter; none of it is real."""
    rng = random.Random(2)
    pieces = ["a@b.c", "x_@d.e-f", "@", "1.2.3.4", "255.1.1.1", "256.1.1.1", "0001.2.3.4", ".", "..", "4111 1111 1111 1111", "4111-1111-1111-1111",
              "0" * 15, "9", "-", " ", "+1 (555) 555-0100", "+49 30 1234567", "+", "(", "é", "😀", "_", "a", "\n", "1" * 400, "%" * 50]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))) for _ in range(400)] + [None, "", "7" * 30_000, "a" * 30_000]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert len(got) == len(texts)
    for row in docs.collect():
        found = sorted((m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p) in enumerate(PLAIN.items())
                       for m in re.finditer(p, row.text or "") if valid(k, m[0]))
        own = got[row.doc_id]
        listed = [s for *_, s in found]
        assert own.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), (row.text, listed, own.spans)
        assert [own.n_email, own.n_ip, own.n_card, own.n_phone] == [sum(s.startswith(k) for s in listed) for k in PLAIN]
        assert [s for s in own.spans.split(",") if s and not s.startswith("id:")] == listed


def test_context_finds_other_identifiers(spark):
    """Made-up member numbers where mail addresses stand elsewhere."""
    texts = [f"please reach member u{i}@example.com today" for i in range(40)] + ["please reach member QX-77812 today", "built in year20260105 by us"]
    spans = [r.spans for r in personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert sum("id:" in s for s in spans) == 1 and "id:20:28" in spans


def test_common_words_say_nothing(spark):
    """Made-up addresses after a word that mostly stands before other things."""
    texts = [f"send it to the u{i}@example.com and the rest of the day to the others" for i in range(60)] + ["part of the 1234567 seats"]
    assert not any("id:" in r.spans for r in personal_data(table(spark, texts)).collect())


def test_uses_of_patterns(spark):
    """All uses of the patterns asked for are counted, and few of the other words reach the shuffle."""
    texts = table(spark, ["call me or call you", "Call", None, "", "call me"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)} x" for i in range(600)])
    asked = spark.sql("select explode(array(xxhash64('call'), xxhash64('call', 'me'), xxhash64('never'))) as pattern")
    got = {r.pattern: r.uses for r in pattern_uses(texts, asked).collect()}
    call, pair, never = (r.pattern for r in asked.collect())
    assert (got[call], got[pair], got.get(never)) == (4, 2, None)
    assert len(got) < 10


def test_no_rows(spark):
    assert personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
