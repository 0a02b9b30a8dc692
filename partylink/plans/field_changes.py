"""Which fields of a party's record the change feed really changes, and which verdicts that outdates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from partylink.functions.text import norm
from partylink.plans.updates import RECORD_FIELDS, REMOVE, last_notices
from partylink.sources.schema import PARTY_FIELDS

# Notices of a party are put in order by stretches of this length, so none has to be sorted whole in one task.
STRETCH_SECONDS = 86_400


def comparable(value: Column, kind: DataType) -> Column:
    """A field's distinct elements without case and outer spaces; a text is one element, and null stays null."""
    if not isinstance(kind, ArrayType):
        return F.when(value.isNotNull(), F.array(norm(value)))
    if isinstance(kind.elementType, StructType):
        fields = kind.elementType.fieldNames()
        # A null element has only null fields here.
        return F.transform(value, lambda e: F.struct(*[norm(e[f]).alias(f) for f in fields]))
    return F.transform(value, lambda e: norm(e))


def differences(old: str, new: str) -> Column:
    """Array of ``field, added, removed`` for the fields in which two record columns differ."""
    found = []
    for field in PARTY_FIELDS:
        before, after = (comparable(F.col(record)[field.name], field.dataType) for record in (old, new))

        def only_in(a: Column, b: Column) -> Column:
            # Where the other side is null, all elements count.
            return F.coalesce(F.array_size(F.array_except(a, b)), F.array_size(F.array_distinct(a)), F.lit(0)).cast("bigint")

        found.append(F.struct(F.lit(field.name).alias("field"), only_in(after, before).alias("added"),
                              only_in(before, after).alias("removed"), (before.isNull() != after.isNull()).alias("one_null")))
    return F.filter(F.array(*found), lambda d: d["one_null"] | (d["added"] > 0) | (d["removed"] > 0))


def with_previous(notices: DataFrame) -> DataFrame:
    """Add ``previous``, the notice before each one about the same party: ``change, record``, or null for the first.

    Each day's notices are put in order on their own, and the last one of each
    day with any is carried to the next, so a party with very many notices is
    spread over many tasks.
    """
    order = ["published_at", "update_id"]
    dealt = notices.withColumn("stretch", F.floor(F.unix_micros("published_at") / (STRETCH_SECONDS * 1_000_000)))
    state = F.struct("change", "record")
    within = dealt.withColumn("earlier", F.lag(state).over(Window.partitionBy("party_id", "stretch").orderBy(*order)))
    last = dealt.groupBy("party_id", "stretch").agg(F.max(F.struct(*order, "change", "record")).alias("last"))
    carried = last.select("party_id", "stretch", F.lag(F.struct("last.change", "last.record")).over(
        Window.partitionBy("party_id").orderBy("stretch")).alias("carried"))
    return within.join(carried, ["party_id", "stretch"]).withColumn("previous", F.coalesce("earlier", "carried")).drop(
        "earlier", "carried", "stretch")


def party_field_changes(snapshot: DataFrame, clean: DataFrame) -> DataFrame:
    """``update_id, party_id, published_at, field, added, removed``: what each notice changed.

    ``clean`` holds distinct notices, which apply in publication order to the
    ``snapshot``.  Case, outer spaces, and the order and repeats of array elements
    don't matter; null, an empty array and an empty text all differ.  ``added`` and
    ``removed`` count elements found only in the new and only in the old record.
    Removals, and notices about parties that aren't listed at that point, give no rows.
    """
    listed = snapshot.dropDuplicates(["id"]).select(
        F.col("id").alias("party_id"), F.struct(*RECORD_FIELDS).alias("snapshot"))
    # Only a party's first notice is compared with the snapshot.
    steps = with_previous(clean.select("update_id", "party_id", "published_at", "change", "record"))
    first = steps.where("previous IS NULL").join(listed, "party_id").withColumn("old", F.col("snapshot")).drop("snapshot", "previous")
    later = steps.where(F.col("previous.change") != REMOVE).withColumn("old", F.col("previous.record")).drop("previous")
    changes = first.unionByName(later).where(F.col("change") != REMOVE)
    return changes.select("update_id", "party_id", "published_at", F.explode(differences("old", "record")).alias("d")).select(
        "update_id", "party_id", "published_at", "d.field", "d.added", "d.removed")


def notice_before(moments: DataFrame, notices: DataFrame) -> DataFrame:
    """Add ``update_id``, the last notice about ``party_id`` published until ``at``, or null.

    Moments and notices are put in order by days, as in :func:`with_previous`.
    """
    # At the same instant, a notice comes before the moments that it holds for.
    events = moments.withColumn("notice", F.lit(None).cast(notices.schema["update_id"].dataType)).unionByName(
        notices.select("party_id", F.col("published_at").alias("at"), F.col("update_id").alias("notice")), allowMissingColumns=True)
    dealt = events.withColumns({"moment": F.col("notice").isNull(),
                                "stretch": F.floor(F.unix_micros("at") / (STRETCH_SECONDS * 1_000_000))})
    until_now = Window.partitionBy("party_id", "stretch").orderBy("at", "moment", "notice").rowsBetween(Window.unboundedPreceding, 0)
    within = dealt.withColumn("latest", F.last("notice", ignorenulls=True).over(until_now)).where("moment")
    last = dealt.groupBy("party_id", "stretch").agg(
        F.max(F.when(~F.col("moment"), F.struct("at", "notice"))).alias("last"))
    earlier = Window.partitionBy("party_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("party_id", "stretch", F.last("last.notice", ignorenulls=True).over(earlier).alias("carried"))
    return within.join(carried, ["party_id", "stretch"]).select(
        *moments.columns, F.coalesce("latest", "carried").alias("update_id"))


def outdated_review_verdicts(snapshot: DataFrame, clean: DataFrame, latest: DataFrame) -> DataFrame:
    """``left_id, right_id, verdict, reviewed_at, change, changed_fields``: verdicts on records that are no longer so.

    A right party's record at the time of the verdict is compared with its
    current one, field by field as in :func:`party_field_changes`.  ``change`` is
    ``removed`` or ``amended``.  Changes that were undone, and parties that weren't
    listed at the time, give no rows.
    """
    reviewed = latest.select("left_id", F.col("right_id").alias("party_id"), "verdict", F.col("reviewed_at").alias("at"))
    about = clean.join(reviewed.select("party_id").distinct(), "party_id", "left_semi")
    now = last_notices(about).select(F.col("id").alias("party_id"), F.col("change").alias("now_change"), F.col("record").alias("now"))
    # Parties without any notice are as they were.
    seen = notice_before(reviewed, about).join(now, "party_id")
    listed = snapshot.dropDuplicates(["id"]).select(
        F.col("id").alias("party_id"), F.lit("").alias("then_change"), F.struct(*RECORD_FIELDS).alias("then"))
    noticed = about.select("update_id", F.col("change").alias("then_change"), F.col("record").alias("then"))
    states = seen.where("update_id IS NULL").join(listed, "party_id").unionByName(
        seen.where("update_id IS NOT NULL").join(noticed, "update_id")).where(F.col("then_change") != REMOVE)
    removed = F.col("now_change") == REMOVE
    fields = F.array_sort(F.transform(differences("then", "now"), lambda d: d["field"]))
    return states.select(
        "left_id", F.col("party_id").alias("right_id"), "verdict", F.col("at").alias("reviewed_at"),
        F.when(removed, "removed").otherwise("amended").alias("change"),
        F.when(removed, F.array().cast("array<string>")).otherwise(fields).alias("changed_fields"),
    ).where((F.col("change") == "removed") | (F.array_size("changed_fields") > 0))
