"""One directory of the companies that registrations name as registrant or manufacturer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.records import VERSION

#: Id, name, address and country columns of each role.
ROLES = {
    "registrant": ["congTyDangKyId", "tenCongTyDangKy", "diaChiDangKy", "nuocDangKy"],
    "manufacturer": ["congTySanXuatId", "tenCongTySanXuat", "diaChiSanXuat", "nuocSanXuat"],
}
DETAILS = ["name", "address", "country"]


def company_directory(registrations: DataFrame) -> DataFrame:
    """company_id, the name, address and country it was last named with, the registrations that name it
    in each role, and n_versions, the number of different details it is named with.

    Mentions are first counted per company and details, so that a company that very many registrations name is never
    gathered in one task.
    """
    mentions = registrations.select(VERSION, F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), *[F.col(c).alias(n) for c, n in zip(columns, ["company_id", *DETAILS])])
        for role, columns in ROLES.items()])).alias("m")).select(VERSION, "m.*").where("company_id is not null")
    versions = mentions.groupBy("company_id", *DETAILS).agg(
        F.max(VERSION).alias("latest"), *[F.count_if(F.col("role") == role).alias(f"n_{role}") for role in ROLES])

    def nulls_last(column: str) -> Column:
        return F.struct(F.col(column).isNull(), F.col(column))

    # The latest version comes first, then the smallest details.
    age = F.struct(F.col("latest").isNull(), -F.unix_micros("latest"))
    first = F.min_by(F.struct(*DETAILS), F.struct(age, *map(nulls_last, DETAILS)))
    return versions.groupBy("company_id").agg(first.alias("d"), *[F.sum(f"n_{r}").alias(f"n_{r}") for r in ROLES], F.count("*").alias("n_versions")).select(
        "company_id", "d.*", *[f"n_{r}" for r in ROLES], "n_versions")
