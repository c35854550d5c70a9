"""Column functions on small hand-made inputs, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import iso_instant

UTC = dt.timezone.utc


def _micros(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))


ISO_CASES = [
    ("2025-07-18T09:30:00.1234567+07:00", dt.datetime(2025, 7, 18, 2, 30, 0, 123456, tzinfo=UTC)),
    ("2025-07-18", dt.datetime(2025, 7, 18, tzinfo=UTC)),
    ("2025-07-18T00:00:00Z", dt.datetime(2025, 7, 18, tzinfo=UTC)),
    ("2025-07-18T00:00:00.000001Z", dt.datetime(2025, 7, 18, 0, 0, 0, 1, tzinfo=UTC)),
    ("2025-07-18T06:59:59+07:00", dt.datetime(2025, 7, 17, 23, 59, 59, tzinfo=UTC)),
    ("2025-07-18T09:30:00", dt.datetime(2025, 7, 18, 9, 30, tzinfo=UTC)),
    ("2025-07-18T09:30:00.5-02:30", dt.datetime(2025, 7, 18, 12, 0, 0, 500000, tzinfo=UTC)),
    ("0001-01-01T00:00:00", dt.datetime(1, 1, 1, tzinfo=UTC)),
    ("2025-07-18T09:30:00.9999999Z", dt.datetime(2025, 7, 18, 9, 30, 0, 999999, tzinfo=UTC)),
    ("July 18, 2025", None),
    ("N/A", None),
    (" 2025-07-18", None),
    ("2025-07-18 ", None),
    ("", None),
    (None, None),
    ("2025-02-30", None),
    ("2025-07-18T24:00:00", None),
    ("2025-07-18T09:30", None),
    ("2025-07-18 09:30:00", None),
    ("2025-07-18T09:30:00.", None),
]


def test_iso_instant(spark):
    df = spark.createDataFrame([(s,) for s, _ in ISO_CASES], "s string")
    got = [r[0] for r in df.select(F.unix_micros(iso_instant("s"))).collect()]
    want = [None if w is None else _micros(w) for _, w in ISO_CASES]
    assert got == want


def test_iso_instant_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        df = spark.createDataFrame([("2025-07-18T09:30:00",)], "s string")
        assert df.select(F.unix_micros(iso_instant("s"))).collect()[0][0] == _micros(
            dt.datetime(2025, 7, 18, 9, 30, tzinfo=UTC))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


INT_CASES = [
    ("12", 12), (" 12 ", 12), ("+12", 12), ("12.7", 12), ("-12.7", -12), ("12.", 12), (".5", 0), ("-.5", 0),
    ("0", 0), ("007", 7), ("1e3", None), ("abc", None), ("N/A", None), ("", None), ("2147483648", None),
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("3000001001", None), (None, None), ("1 2", None),
]


ADDRESS_CASES = [
    ("1 Rd, India", "India", "1 Rd, India"),
    ("1 Rd", "India", "1 Rd, India"),
    ("1 Rd, INDIA", "India", "1 Rd, INDIA, India"),
    ("Indiana Ave", "India", "Indiana Ave"),
    ("1 Rd", "", "1 Rd"),
    ("", "India", ", India"),
    ("Khu Việt Nam", "Việt Nam", "Khu Việt Nam, Việt Nam"),
    (None, "India", None),
    ("1 Rd", None, None),
]


def test_iso_instant_extra_formats(spark):
    df = spark.createDataFrame([("July 18, 2025",), ("2025-07-18",), ("junk",)], "s string")
    got = [r[0] for r in df.select(F.unix_micros(iso_instant("s", extra_formats=("MMMM d, yyyy",), zone="+07:00"))).collect()]
    assert got == [_micros(dt.datetime(2025, 7, 17, 17, tzinfo=UTC)), _micros(dt.datetime(2025, 7, 18, tzinfo=UTC)), None]
