"""Cleaning and parsing expressions on hand-made cases, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxomatch.functions import clean_text, expand_ksic_cell, normalize_ipc, pad_code, parse_ipc_list, pattern_to_prefix

CLEAN = [
    ("한글{ENGLISH}", "한글{ENGLISH}"),
    ("  a\u3000b\u00a0 c\t\n", "a b c"),
    ("a\u001fb", "a b"),
    ("a\u200bb", "a\u200bb"),
    (" NaN ", ""),
    ("None", ""),
    ("null", "null"),
    ("N/A", "N/A"),
    ("nan bread", "nan bread"),
    ("", ""),
    ("\t  ", ""),
    (None, ""),
]

IPC = [
    ("G06F-005/00", "G06F 5/00"),
    ("G06F 5/00", "G06F 5/00"),
    ("G06F005/00", "G06F 5/00"),
    (" G 6 F - 017 / 030 ", "G06F 17/030"),
    ("G06F\u30005/00", "G06F 5/00"),
    ("G06F-000/00", "G06F 0/00"),
    ("A1D", "A01D"),
    ("g06f 5/00", None),
    ("G06F 5", None),
    ("G06F%", None),
    ("G06", None),
    ("G06F--5/00", None),
    ("G06F 5/00(2006.01)", None),
    ("", None),
    (None, None),
]

IPC_LISTS = [
    ("H05K-011/02, G06F-005/00,G06F 5/00", ["H05K 11/02", "G06F 5/00"]),
    ("junk,,A1D,", ["A01D"]),
    ("G06F 5/00|A01D", []),
    ("NaN", []),
    ("", []),
    (None, []),
]

PREFIXES = [
    ("A01D%", "A01D"),
    ("H05K 11/%", "H05K 11/"),
    (" G06F %% ", "G06F"),
    ("G%6F%", "G%6F"),
    ("A01D% %", "A01D%"),
    ("G06F-005/%", "G06F-005/"),
    ("A61K 8/02", "A61K 8/02"),
    ("%", ""),
    (None, ""),
]

CELLS = [
    ("10", ["10"]),
    ("2041", ["2041"]),
    ("01~03", ["01", "02", "03"]),
    ("211, 212", ["211", "212"]),
    ("8 ~ 11", ["08", "09", "10", "11"]),
    ("01~02, 02,,7", ["01", "02", "7"]),
    ("03~01", []),
    ("A~C", ["A~C"]),
    ("1~2~3", ["1~2~3"]),
    ("5~", ["5~"]),
    ("none", ["none"]),
    ("10,nan", ["10", "nan"]),
    ("nan", []),
    (None, []),
]

CODES = [(2041.0, "02041"), (62010.0, "62010"), (2041.9, "02041"), (0.0, "00000"), (123456.0, "123456")]


def run(spark, cases, fn, in_type="string", out_type="string"):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], f"i int, v {in_type}")
    got = dict(df.select("i", fn("v").cast(out_type).alias("o")).collect())
    return [(cases[i][0], cases[i][1], got[i]) for i in range(len(cases))]


@pytest.mark.parametrize("fn,cases,out", [
    (clean_text, CLEAN, "string"),
    (normalize_ipc, IPC, "string"),
    (pattern_to_prefix, PREFIXES, "string"),
])
def test_scalar_cases(spark, fn, cases, out):
    for raw, want, got in run(spark, cases, fn, out_type=out):
        assert got == want, (raw, want, got)


def test_ipc_lists(spark):
    for raw, want, got in run(spark, IPC_LISTS, parse_ipc_list, out_type="array<string>"):
        assert list(got) == want, (raw, want, got)


def test_ksic_cells(spark):
    for raw, want, got in run(spark, CELLS, expand_ksic_cell, out_type="array<string>"):
        assert list(got) == want, (raw, want, got)


def test_pad_codes(spark):
    for raw, want, got in run(spark, CODES, pad_code, in_type="double"):
        assert got == want, (raw, want, got)


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEAN], "v string")
    once = df.select(clean_text("v").alias("v"))
    twice = once.select(clean_text("v").alias("v"))
    assert sorted(r.v for r in once.collect()) == sorted(r.v for r in twice.collect())


def test_normalized_codes_are_fixed_points(spark):
    df = spark.createDataFrame([(c[0],) for c in IPC], "v string")
    codes = df.select(normalize_ipc("v").alias("c")).where(F.col("c").isNotNull())
    again = codes.select("c", normalize_ipc("c").alias("c2")).collect()
    assert again and all(r.c == r.c2 for r in again)


def test_oversized_range_fails(spark):
    df = spark.createDataFrame([("1~999999999",)], "v string")
    with pytest.raises(Exception):
        df.select(expand_ksic_cell("v")).collect()


def test_non_numeric_code_fails(spark):
    df = spark.createDataFrame([("x",)], "v string")
    with pytest.raises(Exception):
        df.select(pad_code("v")).collect()
