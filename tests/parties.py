"""Build small invented party lists for tests (all names, places and numbers are made up)."""

from __future__ import annotations

from partylink.operators.expand import LEFT, RIGHT, with_ids
from partylink.sources.schema import LEFT_PARTY, RIGHT_PARTY

FIELDS = ["type", "name", "aliases", "addresses", "id_numbers", "nationality", "place_of_birth", "position",
          "reported_dates_of_birth"]


def party(id, name, type="Entity", aliases=(), addresses=None, id_numbers=None, nationality=None,
          place_of_birth=None, position=None, dates=None):
    return {
        "id": id, "type": type, "name": name,
        "aliases": None if aliases is None else [{"type": "aka", "value": a} for a in aliases],
        "addresses": addresses, "id_numbers": id_numbers, "nationality": nationality,
        "place_of_birth": place_of_birth, "position": position, "reported_dates_of_birth": dates,
    }


def address(country=None, value=None, postal_code=None):
    return {"country": country, "postal_code": postal_code, "value": value}


def lists(spark, left_rows, right_rows):
    left = spark.createDataFrame([tuple(r[k] for k in ["id", *FIELDS]) for r in left_rows], LEFT_PARTY)
    right = spark.createDataFrame([tuple(r[k] for k in ["id", *FIELDS]) for r in right_rows], RIGHT_PARTY)
    return with_ids(left, LEFT), with_ids(right, RIGHT)
