"""Counts of registrations by country, dosage form, class and issue year, for a dashboard."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = ["n_registrations", "n_withdrawn", "n_expired", "n_valid", "n_undated"]


@F.pandas_udf(T.StringType())
def one_spelling(values: pd.Series) -> pd.Series:
    """Composed (NFC), trimmed and in lower case; NULL for a blank value."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).strip(" ").lower()) or None)


def dashboard(registrations: DataFrame, day: dt.datetime) -> DataFrame:
    """dimension, value and the counts of registrations, one row ``all`` included.

    A registration is withdrawn if it has a withdrawal letter; otherwise it is expired before
    ``day`` (an aware datetime), valid, or undated.  All dimensions are counted in one pass as they are spelled;
    spellings are only unified in the counts, which are few.
    """
    year = F.year(F.to_utc_timestamp("ngayCapSoDangKy", F.current_timezone()))
    letter, expiry = F.coalesce("thongTinRutSoDangKy", F.lit("")), F.col("ngayHetHanSoDangKy")
    state = F.when(letter != "", "n_withdrawn").when(expiry.isNull(), "n_undated").when(
        expiry < F.timestamp_micros(F.lit(int(day.timestamp()) * 1_000_000 + day.microsecond)), "n_expired").otherwise("n_valid")
    rows = registrations.select(F.col("nuocSanXuat").alias("country"), F.col("dangBaoChe").alias("form"),
                                F.col("phanLoaiThuocEnum").cast("string").alias("class"), year.cast("string").alias("issue_year"), state.alias("state"))
    dimensions = ["country", "form", "class", "issue_year"]
    counted = rows.groupingSets([[d] for d in dimensions] + [[]], *dimensions).agg(
        *[F.grouping(d).alias(f"without_{d}") for d in dimensions], F.count("*").alias(COUNTS[0]),
        *[F.count_if(F.col("state") == c).alias(c) for c in COUNTS[1:]])
    dimension = F.coalesce(*[F.when(F.col(f"without_{d}") == 0, d) for d in dimensions], F.lit("all"))
    value = F.coalesce(*dimensions)
    named = counted.select(dimension.alias("dimension"), value.alias("value"), *COUNTS)
    unified = F.when(F.col("dimension").isin("country", "form"), one_spelling("value")).otherwise(F.col("value"))
    return named.groupBy("dimension", unified.alias("value")).agg(*[F.sum(c).alias(c) for c in COUNTS])
