"""Edge vectors of the scalar functions, evaluated by Spark on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfstar.functions.keys import transaction_key
from shelfstar.functions.parsing import is_number_text, pad_upc, parse_hhmm, parse_integer, parse_money
from shelfstar.functions.sizes import size_in_ounces, size_label, standardized_size
from shelfstar.functions.text import fix_description, normalize_label, whitelist

SIZE_CASES = [
    ("16 OZ", "16.0 OZ"), ("26.5OZ", "26.5 OZ"), ("12 OUNCE", "12.0 OZ"), ("N 16 OZ", "16.0 OZ"),
    ("P 1 LB", "16.0 OZ"), ("CR 24 OZ", "24.0 OZ"), ("SO 8 OZ", "8.0 OZ"), ("KH# 2793", "N/A"),
    ("CUST REQST", "N/A"), ("NO TAG", "N/A"), ("GAL", "128.0 OZ"), ("12 FL OZ", "12.0 OZ"),
    ("##########", "N/A"), ("", "N/A"), (" ", "N/A"), (None, "N/A"), ("1.1 LB", "17.6 OZ"),
    ("1 LB 10 OZ", "26.0 OZ"), ("16 OZ BOX", "16.0 OZ"), ("32", "32.0 OZ"), ("12Z", "12.0 OZ"),
    ("6 1/2 OZ", "6.5 OZ"), ("16 OZ.", "16 OZ"), ("N 16 OUNCE", "N 16 OZ"),
    ("2 PK  8 OZ", "2 PK 8 OZ"), ("1 GAL", "1 GAL"), ("7.5", "7.5"), ("P 2 CUP PACK", "2 CUP PACK"),
]


def test_size_standardisation(spark):
    df = spark.createDataFrame(SIZE_CASES, "raw string, want string")
    got = df.select("raw", "want", standardized_size("raw").alias("got")).collect()
    bad = [(r.raw, r.want, r.got) for r in got if r.want != r.got]
    assert not bad


def test_size_label_prefix_only_at_start(spark):
    df = spark.createDataFrame([("P 2 CUP PACK",), ("N 16 OUNCE",)], "raw string")
    assert [r[0] for r in df.select(size_label("raw")).collect()] == ["2 CUP PACK", "N 16 OZ"]


def test_parse_hhmm(spark):
    cases = [("5", dt.datetime(1970, 1, 1, 0, 5)), ("905", dt.datetime(1970, 1, 1, 9, 5)),
             ("0905", dt.datetime(1970, 1, 1, 9, 5)), ("2359", dt.datetime(1970, 1, 1, 23, 59)),
             ("2400", None), ("2460", None), ("1260", None), ("99999", None), ("12:30", None),
             ("7pm", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_hhmm("t")).collect()]
    assert got == [w for _, w in cases]


def test_parse_hhmm_ignores_ansi_and_time_zone(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("905",), ("7pm",)], "t string")
        got = [r[0] for r in df.select(parse_hhmm("t")).collect()]
        assert got == [dt.datetime(1970, 1, 1, 9, 5), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pad_upc_never_truncates(spark):
    df = spark.createDataFrame([("123",), ("12345678901",), (None,)], "u string")
    assert [r[0] for r in df.select(pad_upc("u")).collect()] == ["0000000123", "12345678901", None]


def test_fix_description(spark):
    df = spark.createDataFrame([("PMODORO SCE",), ("CRESCENT",), ("sce",)], "d string")
    got = [r[0] for r in df.select(fix_description("d")).collect()]
    assert got == ["POMODORO SAUCE", "CRESAUCENT", "sce"]


def test_whitelist_is_exact(spark):
    df = spark.createDataFrame([("pasta",), ("Pasta",), (" pasta",), (None,)], "c string")
    assert [r[0] for r in df.select(whitelist("c")).collect()] == ["pasta", "Unknown", "Unknown", "Unknown"]


def test_normalize_label(spark):
    df = spark.createDataFrame([(" FRONT Page ",), ("End  Cap",)], "t string")
    assert [r[0] for r in df.select(normalize_label("t")).collect()] == ["front page", "end  cap"]


def test_number_text(spark):
    cases = [("123", True), ("1e3", True), (" 42 ", True), ("X123", False), ("3508580820#", False),
             ("UPC-123", False), ("", False), (None, False)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "u string")
    assert [r[0] for r in df.select(is_number_text("u")).collect()] == [w for _, w in cases]


def test_parse_money_and_integer(spark):
    df = spark.createDataFrame([("4.61", " 7 "), ("$4.61", "x"), ("", "12.5"), ("3", None)],
                               "m string, i string")
    rows = df.select(parse_money("m").cast("string"), parse_integer("i")).collect()
    assert [tuple(r) for r in rows] == [("4.61", 7), (None, None), (None, None), ("3.00", None)]


def test_transaction_key_writes_nulls_as_empty(spark):
    import hashlib
    df = spark.createDataFrame(
        [(5, dt.datetime(1970, 1, 1, 9, 5), 3, None, 77, "0000000123")],
        "day int, time_of_transaction timestamp_ntz, store bigint, household bigint, "
        "basket bigint, upc string")
    got = df.select(transaction_key(df.schema)).first()[0]
    want = hashlib.sha256(b"5-1970-01-01 09:05:00-3--77-0000000123").hexdigest()
    assert got == want


def test_fractions_keep_their_digits(spark):
    labels = spark.createDataFrame([("6 1/3 OZ",), ("6 1/2 OZ",)], "label string")
    found = [r[0] for r in labels.select(size_in_ounces(F.col("label")).alias("size")).collect()]
    assert found == ["6.333333333333333 OZ", "6.5 OZ"]
