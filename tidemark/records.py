"""The drug-registration record: its fields, where each comes from in a portal item, and the
schemas derived from that one mapping.

The field list is the registry's own (names are the portal's camelCase names, in the order the
staging and main tables declare them).  Everything else in this module is derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "soDangKy"
VERSION = "lastModificationTime"
BATCH_ID = "batch_id"

# The 29 record fields in table order, each with its kind ("int", "time" or "text") and its
# source in a portal item: (nested object or None for top level, field name in that object).
# fullAddress has no source: it is derived from the manufacturer's address and country.
RECORD_FIELDS: list[tuple[str, str, tuple[str | None, str] | None]] = [
    ("idThuoc", "int", (None, "id")),
    ("phanLoaiThuocEnum", "int", (None, "phanLoaiThuocEnum")),
    ("tenCongTyDangKy", "text", ("congTyDangKy", "tenCongTyDangKy")),
    ("diaChiDangKy", "text", ("congTyDangKy", "diaChiDangKy")),
    ("nuocDangKy", "text", ("congTyDangKy", "nuocDangKy")),
    ("congTyDangKyId", "int", (None, "congTyDangKyId")),
    ("tenCongTySanXuat", "text", ("congTySanXuat", "tenCongTySanXuat")),
    ("diaChiSanXuat", "text", ("congTySanXuat", "diaChiSanXuat")),
    ("nuocSanXuat", "text", ("congTySanXuat", "nuocSanXuat")),
    ("congTySanXuatId", "int", (None, "congTySanXuatId")),
    ("fullAddress", "text", None),
    ("soDangKy", "text", (None, "soDangKy")),
    ("soDangKyCu", "text", (None, "soDangKyCu")),
    ("tenThuoc", "text", (None, "tenThuoc")),
    ("dotCap", "text", ("thongTinDangKyThuoc", "dotCap")),
    ("ngayCapSoDangKy", "time", ("thongTinDangKyThuoc", "ngayCapSoDangKy")),
    ("ngayHetHanSoDangKy", "time", ("thongTinDangKyThuoc", "ngayHetHanSoDangKy")),
    ("ngayGiaHanSoDangKy", "time", ("thongTinDangKyThuoc", "ngayGiaHanSoDangKy")),
    ("soQuyetDinh", "text", ("thongTinDangKyThuoc", "soQuyetDinh")),
    ("thongTinRutSoDangKy", "text", ("thongTinRutSoDangKy", "urlCongVanRutSoDangKy")),
    ("dangBaoChe", "text", ("thongTinThuocCoBan", "dangBaoChe")),
    ("dongGoi", "text", ("thongTinThuocCoBan", "dongGoi")),
    ("hamLuong", "text", ("thongTinThuocCoBan", "hamLuong")),
    ("hoatChatChinh", "text", ("thongTinThuocCoBan", "hoatChatChinh")),
    ("tieuChuan", "text", ("thongTinThuocCoBan", "tieuChuan")),
    ("tieuChuanId", "text", ("thongTinThuocCoBan", "tieuChuanId")),
    ("tuoiTho", "text", ("thongTinThuocCoBan", "tuoiTho")),
    ("creationTime", "time", (None, "creationTime")),
    ("lastModificationTime", "time", (None, "lastModificationTime")),
]

# The portal item carries an active flag that the request filters on; no record field holds it.
ACTIVE_FLAG = "kichHoat"
# The address pair that fullAddress is derived from, and the derived column.
ADDRESS, COUNTRY, FULL_ADDRESS = "diaChiSanXuat", "nuocSanXuat", "fullAddress"

COLUMNS: list[str] = [name for name, _, _ in RECORD_FIELDS]
INT_COLUMNS: list[str] = [name for name, kind, _ in RECORD_FIELDS if kind == "int"]
TIME_COLUMNS: list[str] = [name for name, kind, _ in RECORD_FIELDS if kind == "time"]
PAYLOAD_COLUMNS: list[str] = [c for c in COLUMNS if c != KEY]
STAGING_COLUMNS: list[str] = COLUMNS + [BATCH_ID]

# Nested objects of an item, in first-appearance order, each with the leaves the record reads.
NESTED_OBJECTS: dict[str, list[str]] = {}
for _name, _kind, _src in RECORD_FIELDS:
    if _src is not None and _src[0] is not None:
        NESTED_OBJECTS.setdefault(_src[0], []).append(_src[1])
TOP_LEVEL_ITEM_FIELDS: list[str] = [src[1] for _, _, src in RECORD_FIELDS if src is not None and src[0] is None]


def _typed(kind: str) -> T.DataType:
    return {"int": T.IntegerType(), "time": T.TimestampType(), "text": T.StringType()}[kind]


def record_schema() -> T.StructType:
    """The typed record: 32-bit ids, instants for the five times, text for the rest."""
    return T.StructType([T.StructField(n, _typed(k)) for n, k, _ in RECORD_FIELDS])


def staging_schema() -> T.StructType:
    """The staged record: the typed record plus the micro-batch id."""
    return T.StructType(record_schema().fields + [T.StructField(BATCH_ID, T.LongType())])


def wire_text_schema() -> T.StructType:
    """The wire record read as text: every field a string, times still in their original form."""
    return T.StructType([T.StructField(n, T.StringType()) for n in COLUMNS])


def item_schema() -> T.StructType:
    """The nested portal item, every leaf read as text (JSON numbers keep their literal text)."""
    fields = [T.StructField(name, T.StringType()) for name in TOP_LEVEL_ITEM_FIELDS]
    fields.append(T.StructField(ACTIVE_FLAG, T.StringType()))
    for obj, leaves in NESTED_OBJECTS.items():
        fields.append(T.StructField(obj, T.StructType([T.StructField(leaf, T.StringType()) for leaf in leaves])))
    return T.StructType(fields)


def active_flag_schema() -> T.StructType:
    """An item read only for its active flag as a JSON boolean, plus its key."""
    return T.StructType([T.StructField(ACTIVE_FLAG, T.BooleanType()), T.StructField(KEY, T.StringType())])
