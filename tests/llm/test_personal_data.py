"""Personal data found by pattern, checksum and context."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from taxomatch.llm import personal_data, secret_scan

# All addresses and numbers in this file are made up for the test or stand in public documentation.
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, hit: str) -> bool:
    digits = "".join(c for c in hit if c.isdigit())
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in hit.split(".")) if kind == "ip" else True,
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected(text: str | None) -> list[tuple]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(BASE.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def findings(spark, texts: list[str | None]) -> dict[int, list]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r["doc_id"]: [tuple(x) for x in r["findings"]] for r in personal_data.find_personal_data(docs).collect()}


def test_base_spans_equal_a_plain_search(spark):
    rng = random.Random(13)
    pieces = ["a@b.c", "_d@e.f", "@", ".", "-", " ", "+", "1", "255.1.2.3", "256", "4111 1111 1111 1111", "4111-1111", "+49 30 (123) 456-78", "é", "😀", "x", "0", "010.0.0.1", "%", "(", "\n", "5555555555554444", "12345678901"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "1" * 5000, "a." * 5000, "1.2.3.4" * 300, "+1" + " " * 3000 + "2", "1.1.1.1.1.1.1.1.", "0" * 12, "ann@example.org, " * 700]
    got = findings(spark, texts)
    for i, text in enumerate(texts):
        assert [x[:3] for x in got[i] if x[0] in BASE] == expected(text), text


def test_checksums_and_context(spark):
    texts = [
        "Account GB82 WEST 1234 5698 7654 32 is open", "Account GB83 WEST 1234 5698 7654 32", "DE89370400440532013000",
        "Call me: 030 1234 5678 now", "Part 030 1234 5678 now", "my server is 10.0.0.1", "version 10.0.0.1 is out", "10.0.0.1",
    ]
    got = findings(spark, texts)
    assert [[(k, texts[i][s:e]) for k, s, e, _ in got[i]] for i in range(5)] == [
        [("iban", "GB82 WEST 1234 5698 7654 32")], [], [("iban", "DE89370400440532013000")], [("local_phone", "030 1234 5678")], [],
    ]
    assert [got[i][0][3] for i in (5, 6, 7)] == [0.8, 0.3, 0.5]


def test_rows_repeat_lack_ids_and_carry_other_columns(spark):
    docs = spark.createDataFrame([(None, "a@b.cd", 1), (None, "a@b.cd", 2), (5, None, 3)], "doc_id bigint, text string, findings int")
    assert sorted(str((r["doc_id"], len(r["findings"]))) for r in personal_data.find_personal_data(docs).collect()) == ["(5, 0)", "(None, 1)", "(None, 1)"]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_many_matches_in_one_text_take_linear_time(spark):
    def seconds(n: int) -> float:
        text = spark.createDataFrame([("0123456789abcdef01 " * n,)], "text string")
        began = time.monotonic()
        assert text.select(F.size(secret_scan.spans_of(F.col("text"), secret_scan.RULES[2]))).first()[0] == n
        return time.monotonic() - began

    seconds(100)
    assert seconds(40_000) < 10 * max(seconds(10_000), 0.3)
