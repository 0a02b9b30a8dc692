"""Declared schemas of the party lists and their side tables.

Declaring the nested schema instead of inferring it saves a pass over the
input, keeps the two lists' shapes stable when a field is absent from a
delivery, and lets malformed lines be told apart from valid ones.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ALIAS = StructType([StructField("type", StringType()), StructField("value", StringType())])
ADDRESS = StructType(
    [
        StructField("country", StringType()),
        StructField("postal_code", StringType()),
        StructField("value", StringType()),
    ]
)
ID_NUMBER = StructType([StructField("comment", StringType()), StructField("value", StringType())])

# The party fields shared by both lists, in stored order, without the id.
PARTY_FIELDS = [
    StructField("type", StringType()),
    StructField("name", StringType()),
    StructField("aliases", ArrayType(ALIAS)),
    StructField("addresses", ArrayType(ADDRESS)),
    StructField("id_numbers", ArrayType(ID_NUMBER)),
    StructField("nationality", ArrayType(StringType())),
    StructField("place_of_birth", StringType()),
    StructField("position", StringType()),
    StructField("reported_dates_of_birth", ArrayType(StringType())),
]

PARTY_RECORD = StructType(PARTY_FIELDS)

# Left ids are publisher text (padded, sometimes prefixed); right ids are numbers.
LEFT_PARTY = StructType([StructField("id", StringType(), False), *PARTY_FIELDS])
RIGHT_PARTY = StructType([StructField("id", LongType(), False), *PARTY_FIELDS])

LIST_UPDATE = StructType(
    [
        StructField("update_id", LongType(), False),
        StructField("party_id", LongType(), False),
        StructField("change", StringType(), False),
        StructField("published_at", TimestampType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("record", PARTY_RECORD),
    ]
)

MATCH_REVIEW = StructType(
    [
        StructField("review_id", LongType(), False),
        StructField("left_id", LongType(), False),
        StructField("right_id", LongType(), False),
        StructField("verdict", StringType(), False),
        StructField("reviewer", StringType(), False),
        StructField("reviewed_at", TimestampType(), False),
        StructField("note", StringType()),
    ]
)

RAW_LIST_LINE = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("source", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("body", StringType(), False),
    ]
)

TABLE_SCHEMAS = {
    "left_parties": LEFT_PARTY,
    "right_parties": RIGHT_PARTY,
    "list_updates": LIST_UPDATE,
    "match_reviews": MATCH_REVIEW,
    "raw_list_lines": RAW_LIST_LINE,
}
