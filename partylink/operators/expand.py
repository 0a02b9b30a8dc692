"""Expand nested party records into flat, normalised rows.

Every function takes a party list as read (one row per listed party, nested
arrays) and returns a DataFrame.  Expansion happens inside each record, so
two records that share an id are never cross-combined.  The helpers that
return arrays (``name_entries``, ``address_entries``) let joins carry a
record's names or addresses as one value and explode them only after the
join, which keeps join inputs small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.functions.text import norm, numeric_id

LEFT = "left"
RIGHT = "right"
ENTITY = "Entity"
INDIVIDUAL = "Individual"
PRIMARY_NAME_TYPE = "name"


def with_ids(parties: DataFrame, side: str) -> DataFrame:
    """Add ``list``, ``raw_id`` (the id as stored, as text) and the numeric ``id``.

    Right ids are numbers already; left ids are publisher text parsed by
    :func:`partylink.functions.text.numeric_id` (null when not numeric).
    """
    raw = F.col("id").cast("string")
    numeric = F.col("id").cast("bigint") if side == RIGHT else numeric_id("id")
    return parties.withColumns({"list": F.lit(side), "raw_id": raw, "id": numeric})


def of_type(parties: DataFrame, kind: str) -> DataFrame:
    """Keep records whose type is exactly ``kind`` (case-sensitive, as the jobs do)."""
    return parties.where(F.col("type") == kind)


def name_entries(name: Column | str = "name", aliases: Column | str = "aliases") -> Column:
    """Array of a record's names: its aliases plus its primary name typed ``name``.

    Entries equal in type and value are kept once, then both fields are
    normalised.  A null aliases array makes the whole array null, so such a
    record has no usable name (its primary name is lost); an empty aliases
    array leaves just the primary name.
    """
    name = F.col(name) if isinstance(name, str) else name
    aliases = F.col(aliases) if isinstance(aliases, str) else aliases
    primary = F.array(F.struct(F.lit(PRIMARY_NAME_TYPE).alias("type"), name.alias("value")))
    entries = F.array_distinct(F.concat(aliases, primary))
    return F.transform(
        entries,
        lambda e: F.struct(norm(e.getField("type")).alias("alias_type"),
                           norm(e.getField("value")).alias("alias_value")),
    )


def address_entries(addresses: Column | str = "addresses") -> Column:
    """Array of a record's distinct raw addresses, each field normalised.

    A null or empty array gives one all-null address, so records without
    addresses still take part in address-carrying joins.
    """
    addresses = F.col(addresses) if isinstance(addresses, str) else addresses
    normalised = F.transform(
        F.array_distinct(addresses),
        lambda a: F.struct(
            norm(a.getField("country")).alias("address_country"),
            norm(a.getField("value")).alias("address_value"),
            norm(a.getField("postal_code")).alias("address_postal_code"),
        ),
    )
    empty = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in
                               ("address_country", "address_value", "address_postal_code")]))
    return F.when(F.coalesce(F.array_size(normalised), F.lit(0)) == 0, empty).otherwise(normalised)


def nationality_entries(nationality: Column | str = "nationality") -> Column:
    """Array of normalised nationalities; null or empty gives one null entry."""
    nationality = F.col(nationality) if isinstance(nationality, str) else nationality
    normalised = F.transform(nationality, lambda x: norm(x))
    return F.when(F.coalesce(F.array_size(normalised), F.lit(0)) == 0,
                  F.array(F.lit(None).cast("string"))).otherwise(normalised)


def unbroadcast(expanded: DataFrame) -> DataFrame:
    """Keep rows taken out of the nested lists from being broadcast when they are joined.

    Spark sizes such rows by the compressed file they come from, though a list
    of a few megabytes expands to hundreds, and the driver would hold all of
    them.  A sort-merge join keeps them in the tasks and may spill.
    """
    return expanded.hint("merge")


def _explode_struct(df: DataFrame, array: Column, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.explode_outer(array).alias("_e")).select(*keep, "_e.*")


def party_names(parties: DataFrame) -> DataFrame:
    """One row per record and distinct normalised name: ``list, id, alias_type, alias_value``."""
    return _explode_struct(parties, name_entries(), ["list", "id"]).distinct()


def party_addresses(parties: DataFrame) -> DataFrame:
    """One row per record and distinct normalised address, all-null when it has none."""
    return _explode_struct(parties, address_entries(), ["list", "id"]).distinct()


def party_id_numbers(parties: DataFrame) -> DataFrame:
    """One row per normalised identity number; records with none give one null row."""
    return (
        parties.select("list", "id", F.explode_outer("id_numbers").alias("n"))
        .select(
            "list",
            "id",
            norm(F.col("n.comment")).alias("id_number_comment"),
            norm(F.col("n.value")).alias("id_number_value"),
        )
        .distinct()
    )


def party_nationalities(parties: DataFrame) -> DataFrame:
    """One row per normalised nationality; records with none give one null row."""
    return (
        parties.select("list", "id", F.explode_outer("nationality").alias("n"))
        .select("list", "id", norm(F.col("n")).alias("nationality"))
        .distinct()
    )


def birth_date_strings(parties: DataFrame) -> DataFrame:
    """People's normalised reported birth dates; people who report none give no row."""
    return (
        of_type(parties, INDIVIDUAL)
        .select("list", "id", F.explode("reported_dates_of_birth").alias("d"))
        .select("list", "id", norm(F.col("d")).alias("dob"))
        .distinct()
    )


def _id_number_fields() -> list[Column]:
    return [
        norm(F.col("_n.value")).alias("id_number_value"),
        norm(F.col("_n.comment")).alias("id_number_comment"),
    ]


def flat_organizations(parties: DataFrame) -> DataFrame:
    """Organisations flattened to one row per name, identity number and address of a record."""
    return (
        of_type(parties, ENTITY)
        .select(
            "list", "id", "name", "position",
            F.explode_outer(name_entries()).alias("_a"),
            "id_numbers", "addresses",
        )
        .select("*", F.explode_outer("id_numbers").alias("_n"))
        .select("*", F.explode_outer(F.array_distinct("addresses")).alias("_d"))
        .select(
            "list",
            "id",
            norm("name").alias("name"),
            F.col("_a.alias_value"),
            F.col("_a.alias_type"),
            *_id_number_fields(),
            norm("position").alias("position"),
            norm(F.col("_d.country")).alias("address_country"),
            norm(F.col("_d.value")).alias("address_value"),
            norm(F.col("_d.postal_code")).alias("address_postal_code"),
        )
        .distinct()
    )


def flat_persons(parties: DataFrame) -> DataFrame:
    """People flattened to one row per name, identity number and nationality of a record."""
    return (
        of_type(parties, INDIVIDUAL)
        .select(
            "list", "id", "name", "position", "place_of_birth",
            F.explode_outer(name_entries()).alias("_a"),
            "id_numbers", "nationality",
        )
        .select("*", F.explode_outer("id_numbers").alias("_n"))
        .select("*", F.explode_outer("nationality").alias("_c"))
        .select(
            "list",
            "id",
            norm("name").alias("name"),
            F.col("_a.alias_value"),
            F.col("_a.alias_type"),
            *_id_number_fields(),
            norm("position").alias("position"),
            norm("place_of_birth").alias("place_of_birth"),
            norm(F.col("_c")).alias("nationality"),
        )
        .distinct()
    )
