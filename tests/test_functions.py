"""Column functions against hand-written expectations, including awkward inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.functions import key_text, pad_zip, surrogate_key, text_or_null, title_case


def test_title_case_breaks_on_any_non_alphanumeric(spark):
    rows = [("sao jose-do x",), ("d'oeste",), ("MOGI-GUACU",), ("  são paulo ",), ("3rd street",), (None,), ("",)]
    df = spark.createDataFrame(rows, "c string").select(title_case("c").alias("t"))
    assert [r.t for r in df.collect()] == [
        "Sao Jose-Do X", "D'Oeste", "Mogi-Guacu", "  São Paulo ", "3rd Street", None, "",
    ]


def test_pad_zip_pads_only_short_digit_strings(spark):
    rows = [("1234",), ("01234",), ("123456",), ("12a4",), ("",), ("   ",), (" 987 ",), (None,)]
    df = spark.createDataFrame(rows, "z string").select(pad_zip("z").alias("p"))
    assert [r.p for r in df.collect()] == ["01234", "01234", "123456", "12a4", None, None, "00987", None]


def test_text_or_null_trims_spaces_only(spark):
    rows = [("  ok  ",), ("   ",), ("\tkeep\t",), (" x ",), (None,)]
    df = spark.createDataFrame(rows, "c string").select(text_or_null("c").alias("t"))
    assert [r.t for r in df.collect()] == ["ok", None, "\tkeep\t", " x ", None]


def test_surrogate_key_text_form(spark):
    df = spark.createDataFrame(
        [("u1", dt.datetime(2017, 1, 1, 10, 0, 0)), ("u2", dt.datetime(2017, 1, 1, 10, 0, 0, 500000)), (None, None)],
        "p string, t timestamp_ntz",
    )
    got = [r.k for r in df.select(surrogate_key("p", "t").alias("k")).collect()]
    import hashlib

    want = [hashlib.md5(s.encode()).hexdigest() for s in ("u1|2017-01-01 10:00:00", "u2|2017-01-01 10:00:00.5", "~|~")]
    assert got == want


def test_key_text_joins_in_key_order(spark):
    df = spark.createDataFrame([("o1", 2)], "a string, b int")
    assert df.select(key_text("a", "b").alias("k")).first().k == "o1|2"
    assert df.select(key_text(F.col("a")).alias("k")).first().k == "o1"
