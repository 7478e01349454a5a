"""Change detection between an incoming batch and the stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from epizone.columns import REPORT_KEY


def filter_after_last_stored_date(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows dated after the latest stored date, or all of them if nothing is stored.

    This is cheap, but misses late-arriving and revised rows. Use ``compare_reports`` to detect those.
    """
    high_watermark = stored.agg(F.max("date")).first()[0]
    return (
        incoming
        if high_watermark is None
        else incoming.filter(col("date") > high_watermark)
    ).distinct()


def compare_reports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the post-merge state of every report in either table, with its ``old_value`` and ``change_kind``.

    ``change_kind`` is ``insert``, ``update``, ``same`` for a resent value, or ``kept`` if nothing newer arrived.
    ``supersedes`` flags the rows to upsert, including unchanged values with a later timestamp.
    Either table may hold a few versions of a report, in which case the latest is used.
    """
    version = struct("received_at", "value")
    old = col("old")
    new = col("new")
    is_new = col("is_new")
    latest = greatest(old, new)
    change_kind = (
        when(old.isNull(), "insert")
        .when(new.isNull() | (new < old), "kept")
        .when(new["value"].eqNullSafe(old["value"]), "same")
        .otherwise("update")
    )
    return (
        stored.select(*REPORT_KEY, "received_at", "value", lit(False).alias("is_new"))
        .union(incoming.select(*REPORT_KEY, "received_at", "value", lit(True)))
        # Co-locating each zone's reports greatly improves compression in the downstream tables.
        .repartition("zone")
        .groupBy(*REPORT_KEY)
        .agg(
            F.max(when(~is_new, version)).alias("old"),
            F.max(when(is_new, version)).alias("new"),
        )
        .select(
            *REPORT_KEY,
            latest["received_at"].alias("received_at"),
            latest["value"].alias("value"),
            old["value"].alias("old_value"),
            change_kind.alias("change_kind"),
            (~latest.eqNullSafe(old)).alias("supersedes"),
        )
    )
