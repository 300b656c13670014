"""Change data capture: reduce a snapshot plus a change log to current rows, and audit it.

Versions of a key are ordered by ``(extracted_at, change_seq)``, snapshot rows first.
The latest version is picked with ``max(struct(order, row))`` per key: an ordinary
aggregate with a partial, map-side phase, so a key with millions of changes is reduced
in many tasks before its final row is chosen (a ``row_number`` window would sort every
version of a hot key in one task). Only after the latest version is known are deletes
dropped, so a late update captured before a delete can never revive the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.frames import union_all
from marketlake.functions.scalar import normalized_label

ORDER_VALUE_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                       "order_approved_at", "order_delivered_carrier_date",
                       "order_delivered_customer_date", "order_estimated_delivery_date"]


def as_versions(snapshot: DataFrame | None, changes: DataFrame | None, columns) -> DataFrame:
    """Snapshot rows and change rows as one frame of versions with an ordering struct.

    Snapshot rows are inserts older than every change (``_src`` 0); changes carry
    ``_src`` 1, their capture time and sequence number.
    """
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select(F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("extracted_at"),
                                     F.lit(None).cast("long").alias("change_seq"), F.lit("I").alias("op"),
                                     *columns))
    if changes is not None:
        parts.append(changes.select(F.lit(1).alias("_src"), "extracted_at", "change_seq", "op", *columns))
    out = union_all(parts)
    return out


def landed_versions(rows: DataFrame, columns=ORDER_VALUE_COLUMNS) -> DataFrame:
    """Rows read from bronze as versions. Snapshot rows have no sequence number (-1) and come first."""
    changed = F.col("change_seq") != -1
    return rows.select(changed.cast("int").alias("_src"), F.when(changed, F.col("extracted_at")).alias("extracted_at"), "change_seq", "op", *columns)


def latest_versions(versions: DataFrame, keys, columns) -> DataFrame:
    """The latest version of every key, delete markers included (``op`` kept)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in columns if c not in keys]
    best = F.max(F.struct("_src", "extracted_at", "change_seq", "op", *payload)).alias("_v")
    return versions.groupBy(*keys).agg(best).select(
        *keys, "_v._src", "_v.extracted_at", "_v.change_seq", "_v.op", *[F.col(f"_v.{c}").alias(c) for c in payload])


def cdc_current(snapshot: DataFrame, changes: DataFrame, keys="order_id", columns=None) -> DataFrame:
    """Current rows: the latest version per key wins, and a latest delete removes the key."""
    columns = list(columns or ORDER_VALUE_COLUMNS)
    latest = latest_versions(as_versions(snapshot, changes, columns), keys, columns)
    return latest.where(F.col("op") != "D").select(*columns)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Changes with replays counted once; rows sharing ``change_seq`` are copies."""
    return changes.dropDuplicates(["change_seq"])


def change_log_audit(changes: DataFrame) -> DataFrame:
    """Per key: changes, replayed rows, deletes, the final operation, first and last capture.

    Rows are first folded per (order, change) with partial aggregation, which removes
    replays before the per-order aggregate; a hot order is thus spread over tasks.
    """
    per_change = changes.groupBy("order_id", "change_seq").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("op").alias("op"), F.first("extracted_at").alias("extracted_at"))
    last = F.max(F.struct("extracted_at", "change_seq", "op"))
    return per_change.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("changes"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("replayed_rows"),
        F.count(F.when(F.col("op") == "D", 1)).alias("deletes"),
        last.op.alias("final_op"),
        F.min("extracted_at").alias("first_at"), F.max("extracted_at").alias("last_at"))


def order_lifecycle_durations(changes: DataFrame) -> DataFrame:
    """Hours from an order's first captured change to its first delivered, non-delete change."""
    delivered = (normalized_label("order_status") == "delivered") & (F.col("op") != "D")
    per_order = changes.groupBy("order_id").agg(
        F.min("extracted_at").alias("first_at"),
        F.min(F.when(delivered, F.col("extracted_at"))).alias("delivered_at"))
    hours = (F.unix_micros("delivered_at") - F.unix_micros("first_at")) / F.lit(3_600_000_000.0)
    return per_order.where(F.col("delivered_at").isNotNull()).select(
        "order_id", "first_at", "delivered_at", hours.alias("hours"))


def order_change_sessions(changes: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Bursts of changes per key: a new session starts after more than ``gap_hours`` idle.

    Replays are removed first. Capture times are then cut into buckets of ``gap_hours``:
    any two changes in one bucket are less than a gap apart, so a bucket never splits a
    session, and only a bucket's first change can open one: it does when the key's
    previous bucket is empty or its last change is more than a gap earlier. Everything
    is an aggregate per (key, bucket), so a key with millions of changes is spread over
    many tasks; the one window left numbers sessions over those per-bucket rows, at most
    one per ``gap_hours`` of the key's history.
    """
    gap = int(gap_hours * 3_600_000_000)
    d = distinct_changes(changes).select("order_id", F.unix_micros("extracted_at").alias("_us"))
    per_bucket = d.groupBy("order_id", F.floor(F.col("_us") / F.lit(gap)).alias("_b")).agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_n"))
    prev = per_bucket.select("order_id", (F.col("_b") + 1).alias("_b"), F.col("_last").alias("_prev_last"))
    opens = F.col("_prev_last").isNull() | ((F.col("_first") - F.col("_prev_last")) > F.lit(gap))
    flagged = per_bucket.join(prev, ["order_id", "_b"], "left").withColumn("_open", opens)
    w = Window.partitionBy("order_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = flagged.withColumn("_session", F.max(F.when(F.col("_open"), F.col("_first"))).over(w))
    return sessions.groupBy("order_id", "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("changes")).select("order_id", "session_start", "session_end", "changes")


def order_history(snapshot: DataFrame, changes: DataFrame, columns=ORDER_VALUE_COLUMNS) -> DataFrame:
    """Every version of every order that is not a delete, with the time span in which it held.

    Versions are sorted over all tasks by order and time, so an order with any number of changes
    is spread out. Windows then number the versions within each task; for the orders that reach
    over the edge of a task, at most two for each, earlier versions are added and the next
    one is looked up in the tasks that follow.
    """
    place = ["_src", "extracted_at", "change_seq"]
    placed = (as_versions(snapshot, changes, columns).distinct().repartitionByRange("order_id", *place)
              .withColumn("_task", F.spark_partition_id()).checkpoint())
    tasks = placed.groupBy("order_id", "_task").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*place)).extracted_at.alias("first"))
    split = tasks.groupBy("order_id").count().where("count > 1").select("order_id")
    by_task = Window.partitionBy("order_id").orderBy("_task")
    edges = tasks.join(split, "order_id", "left_semi").select(
        "order_id", "_task", (F.sum("n").over(by_task) - F.col("n")).alias("_before"), F.lead("first").over(by_task).alias("_next"))
    within = Window.partitionBy("order_id", "_task").orderBy(*place)
    return (placed.withColumns({"_number": F.row_number().over(within), "_following": F.lead("extracted_at").over(within)})
            .join(edges, ["order_id", "_task"], "left").where("op <> 'D'")
            .select("order_id", (F.col("_number") + F.coalesce("_before", F.lit(0))).cast("int").alias("version"),
                    F.col("extracted_at").alias("valid_from"), F.coalesce("_following", "_next").alias("valid_to"),
                    *[c for c in columns if c != "order_id"]))
