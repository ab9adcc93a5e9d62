"""The leverage table: latest value per symbol, its history and as-of lookups.

The leverage log is a compacted topic: for each symbol the record with the
greatest ``seq`` decides, and a null leverage deletes the symbol.  Picking
that record (``max_by`` over ``seq``) is unchanged by replayed copies, so
none of these jobs needs a dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import ROWS_PER_BUCKET
from tickwise.functions.columns import ascii_upper, route
from tickwise.operators.scan import asof_latest, order_buckets

_UNBOUNDED = Window.unboundedPreceding


def latest_leverage(records: DataFrame) -> DataFrame:
    """The current leverage table: one row per symbol whose last record is not a delete.

    ``max_by`` keeps the value of the greatest-seq record even when it is
    null (a delete), and aggregates by hash with partial aggregation.
    """
    return (records.groupBy("symbol").agg(F.max_by("leverage", "seq").alias("leverage"))
            .where(F.col("leverage").isNotNull()))


def leverage_table_as_of(records: DataFrame, at_ms: int) -> DataFrame:
    """The leverage table as it stood at ``at_ms`` (records published by then)."""
    return latest_leverage(records.where(F.col("record_ms") <= F.lit(at_ms)))


def lookup_leverage(requested: DataFrame, table: DataFrame) -> DataFrame:
    """Current leverage of each requested symbol that has one (exact match, once each)."""
    wanted = requested.select("symbol").distinct()
    return table.join(wanted, "symbol", "left_semi")


def leverage_history(records: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Validity periods ``[valid_from_ms, valid_to_ms)`` of each symbol's leverage.

    The state at time t is decided by the greatest-seq record published by t,
    a step function that only changes at publish times.  States are computed
    per (symbol, time bucket) with a carry-in from earlier buckets (a hash
    aggregate per bucket); a period ends where the next change starts,
    looked up in later buckets when the bucket has none.
    """
    points = records.groupBy("symbol", "record_ms").agg(
        F.max("seq").alias("_ps"), F.max_by("leverage", "seq").alias("_pv"))
    buckets = order_buckets(points, "record_ms", rows_per_bucket)
    points = points.withColumn("_b", buckets.of()).where(F.col("_b").isNotNull())
    ordered = Window.partitionBy("symbol", "_b").orderBy("record_ms")
    upto = ordered.rowsBetween(_UNBOUNDED, 0)
    framed = points.select(
        "*", F.max("_ps").over(upto).alias("_so"), F.max_by("_pv", "_ps").over(upto).alias("_sv"),
        F.row_number().over(ordered).alias("_rn"))
    per = points.groupBy("symbol", "_b").agg(F.max("_ps").alias("_bo"),
                                             F.max_by("_pv", "_ps").alias("_bv"))
    earlier = Window.partitionBy("symbol").orderBy("_b").rowsBetween(_UNBOUNDED, -1)
    carry = per.select("symbol", "_b", F.max("_bo").over(earlier).alias("_co"),
                       F.max_by("_bv", "_bo").over(earlier).alias("_cv"))
    use_local = F.col("_co").isNull() | (F.col("_so") > F.col("_co"))
    state = (framed.join(carry, ["symbol", "_b"], "left")
             .withColumn("_value", F.when(use_local, F.col("_sv")).otherwise(F.col("_cv"))))
    previous = F.when(F.col("_rn") == 1, F.col("_cv")).otherwise(F.lag("_value").over(ordered))
    changes = (state.withColumn("_prev", previous)
               .where(~F.col("_value").eqNullSafe(F.col("_prev")))
               .select("symbol", "_b", "record_ms", "_value"))
    first_change = changes.groupBy("symbol", "_b").agg(F.min("record_ms").alias("_first"))
    later = Window.partitionBy("symbol").orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    next_bucket = first_change.select("symbol", "_b", F.min("_first").over(later).alias("_next_b"))
    return (changes.join(next_bucket, ["symbol", "_b"], "left")
            .withColumn("valid_to_ms", F.coalesce(F.lead("record_ms").over(ordered), F.col("_next_b")))
            .where(F.col("_value").isNotNull())
            .select("symbol", F.col("_value").alias("leverage"),
                    F.col("record_ms").alias("valid_from_ms"), "valid_to_ms"))


def leverage_at_arrival(quotes: DataFrame, records: DataFrame,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each quote with the leverage in force at its publish time.

    ``quotes`` may hold replayed copies; each record comes out once.  Adds ``leverage`` (null when none or deleted) and ``_decided`` (the
    deciding record as ``struct(order, value)``, null when there is none).
    An update published at the same instant as the quote applies to it.
    """
    joined = asof_latest(quotes, records, key="symbol", probe_time="record_ms",
                         record_time="record_ms", record_order="seq", value="leverage",
                         out="_decided", rows_per_bucket=rows_per_bucket)
    return joined.withColumn("leverage", F.col("_decided.value"))


def leverage_coverage_by_route(arrived: DataFrame) -> DataFrame:
    """Per route: quotes, and how many carried a leverage when they arrived."""
    has = F.col("leverage").isNotNull().cast("long")
    return (arrived.groupBy(route("symbol").alias("route"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.sum(has).alias("with_leverage"),
                 F.sum(F.lit(1) - has).alias("without_leverage")))


def leverage_miss_reasons(arrived: DataFrame, records: DataFrame) -> DataFrame:
    """Why each quote got no leverage at arrival.

    ``deleted``: the deciding record is a delete; ``not_yet``: the symbol has
    records, all published after the quote; ``case_variant``: only symbols
    equal to it ignoring ASCII case have records; ``never``: none at all.
    The two lookups are per-symbol tables, far smaller than the quotes.
    """
    missed = arrived.where(F.col("leverage").isNull())
    known = records.select("symbol").distinct().withColumn("_known", F.lit(True))
    folds = (records.select(ascii_upper("symbol").alias("_fold")).distinct()
             .withColumn("_variant", F.lit(True)))
    joined = (missed.join(known, "symbol", "left")
              .join(folds, ascii_upper(missed["symbol"]) == folds["_fold"], "left"))
    reason = (F.when(F.col("_decided").isNotNull(), F.lit("deleted"))
              .when(F.col("_known"), F.lit("not_yet"))
              .when(F.col("_variant"), F.lit("case_variant"))
              .otherwise(F.lit("never")))
    return joined.select("seq", "symbol", reason.alias("reason"))


def leverage_at_request(requests: DataFrame, records: DataFrame,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each leverage read request answered with the leverage in force when it was made."""
    joined = asof_latest(requests, records, key="symbol", probe_time="requested_ms",
                         record_time="record_ms", record_order="seq", value="leverage",
                         out="_decided", rows_per_bucket=rows_per_bucket)
    return (joined.where(F.col("_decided.value").isNotNull())
            .select("request_id", "symbol", F.col("_decided.value").alias("leverage")))
