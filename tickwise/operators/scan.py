"""Skew-safe ordered scans: running counts, running maxima and as-of lookups.

A window function partitioned by symbol (or by nothing, for a global order)
sorts a whole key inside one task; a hot symbol or a global order would then
sit on one executor.  These scans cut the order column into contiguous
buckets instead.  Each bucket is processed inside one task, and what earlier
buckets contribute (the carry-in) comes from a small per-bucket aggregate
joined back.  Per-task work is bounded by the bucket size, whatever the key
distribution.

Buckets are cut by rows, not by width: one statistics pass takes the quantiles
of the order column, so busy hours get more buckets than quiet ones, and a
record with a wrong clock does not stretch the others.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import ROWS_PER_BUCKET
from tickwise.sources.logs import drop_copies

_UNBOUNDED = Window.unboundedPreceding


def _non_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keeps rows whose ``columns`` are set.

    Stating this once below a shared subtree keeps the branches of a scan
    identical: otherwise a join infers the condition for one branch only, and
    the shuffle below them can no longer be reused.
    """
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


@dataclass(frozen=True)
class Buckets:
    """Buckets over an order column, made of equal-width cells.

    Neighbouring cells with few rows share a bucket; a cell with many has ``parts`` buckets of its own.
    """

    column: str
    low: int
    width: int
    count: int
    first: tuple[int, ...]
    parts: tuple[int, ...]
    rows: int = 0

    def of(self) -> Column:
        """Bucket number of each row (0-based, never decreasing with the order)."""
        value = F.col(self.column)
        cell = F.greatest(F.lit(0), F.least(F.lit(len(self.first) - 1), F.floor((value - F.lit(self.low)) / F.lit(self.width))))
        if len(self.first) == 1:
            first, parts = F.lit(self.first[0]), F.lit(self.parts[0])
        else:
            # Each table is one text, which the optimizer turns into an array once; thousands of literals would slow planning.
            tables = (F.split(F.lit(",".join(map(str, x))), ",").cast("array<bigint>") for x in (self.first, self.parts))
            first, parts = (F.element_at(x, (cell + 1).cast("int")) for x in tables)
        within = F.greatest(F.lit(0), F.least(F.lit(self.width - 1), value - F.lit(self.low) - cell * F.lit(self.width)))
        return F.when(value.isNotNull(), first + F.floor(within * parts / F.lit(self.width))).cast("int")


# Steps of the quantile statistics, and cells between the outermost of them.
QUANTILES, CELLS = 256, 2048


def order_buckets(df: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                  min_buckets: int | None = None) -> Buckets:
    """Plans buckets of about ``rows_per_bucket`` rows over ``column``.

    At least ``min_buckets`` buckets (default: the session's shuffle
    partitions) are planned, so small inputs still use every core.
    """
    shares = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
    row = df.agg(F.count(column).alias("n"), F.percentile_approx(column, shares, 4 * QUANTILES).alias("at")).first()
    if not row["n"]:
        return Buckets(column, 0, 1, 1, (0,), (1,))
    if min_buckets is None:
        min_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    target = 1 / max(min_buckets, -(-int(row["n"]) // int(rows_per_bucket)))
    # The outermost quantiles may be stray values; what lies beyond the next ones joins the cells at the ends.
    at = row["at"][1:-1]
    low, width = at[0], max(1, -(-(at[-1] - at[0] + 1) // CELLS))
    cells = min(CELLS, (at[-1] - low) // width + 1)

    def share_below(value: int) -> float:
        i = bisect_right(at, value)
        if not 0 < i < len(at):
            return i / len(at)
        return (i + (value - at[i - 1]) / (at[i] - at[i - 1]) - 1) / (len(at) - 1)

    first, parts, bucket, held = [], [], 0, 0.0
    for cell in range(cells):
        share = share_below(low + (cell + 1) * width) - share_below(low + cell * width)
        own = min(width, max(1, round(share / target)))
        if held and (own > 1 or held + share > 1.5 * target):
            bucket, held = bucket + 1, 0.0
        first.append(bucket)
        parts.append(own)
        held += share
        if own > 1 or held >= target:
            bucket, held = bucket + own, 0.0
    return Buckets(column, low, width, bucket + 1, tuple(first), tuple(parts), int(row["n"]))


def spread(rows: DataFrame, keys: list[str], buckets: Buckets) -> DataFrame:
    """Shuffles by ``keys``, the last of which is the bucket; from the size of one bucket on, into a task per bucket.

    Without a given number of tasks, adaptive execution merges them by their compressed size.  A row of an
    ordered log takes about ten bytes there, but hundreds in a sort or a hash table.
    """
    if buckets.rows <= ROWS_PER_BUCKET:
        return rows.repartition(*keys)
    if len(keys) == 1:  # by number, as hashing would put several buckets into one task
        return rows.repartitionById(buckets.count, F.col(keys[0]))
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows.repartition(max(usual, buckets.count), *keys)


def distinct_by_seq_within(df: DataFrame, keys: list[str], buckets: Buckets | None = None) -> DataFrame:
    """Shuffles once by ``keys`` and drops replayed copies (equal ``seq``) there.

    ``keys`` must be values every copy of a record shares (columns of the
    record, or functions of them such as a seq bucket); copies then meet in
    one partition and the later operators keyed by ``keys`` reuse this
    shuffle.  Copies are identical rows, so a row-level distinct of the
    selected columns removes them.
    """
    rows = _non_null(df, keys)
    return drop_copies(rows.repartition(*keys) if buckets is None else spread(rows, keys, buckets))


def running_count(df: DataFrame, keys: list[str], order: str | list[str], bucket: str,
                  out: str = "count") -> DataFrame:
    """Adds ``out``: rows with the same ``keys`` and ``order`` up to the row's own.

    ``order`` (one column or several) must be unique within ``keys`` and
    ``bucket`` must not decrease along it.
    """
    parts = [*keys, bucket]
    order_cols = [order] if isinstance(order, str) else list(order)
    df = _non_null(df, parts)
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(*parts).orderBy(*order_cols)))
    # Rows per (keys, bucket): a hash aggregate over the same input, which
    # reads the shuffle the window uses when the input is already partitioned
    # by these columns.
    per = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
    carry = per.select(*parts, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_carry"))
    return (local.join(carry, parts, "inner")
            .withColumn(out, (F.col("_local") + F.col("_carry")).cast("long"))
            .drop("_local", "_carry"))


def running_max_global(df: DataFrame, value: str, order: str, buckets: Buckets,
                       bucket: str, out: str, carry_source: DataFrame | None = None) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over all rows with ``order`` up to the row's own.

    The order is global (no key).  The carry-in table has one row per bucket,
    ``buckets.count`` rows at most, so broadcasting it is bounded by the plan.
    A maximum ignores repeated rows, so ``carry_source`` may be the input
    before copies were dropped (and before its shuffle): the per-bucket
    maxima then aggregate map-side and only one row per bucket and task is
    shuffled.
    """
    upto = Window.partitionBy(bucket).orderBy(order).rowsBetween(_UNBOUNDED, 0)
    local = df.withColumn("_run", F.max(value).over(upto))
    source = df if carry_source is None else carry_source
    per = source.groupBy(bucket).agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
    carry = per.select(bucket, F.max("_bmax").over(earlier).alias("_carry"))
    if buckets.count <= 1_000_000:
        carry = F.broadcast(carry)
    return (local.join(carry, bucket, "left")
            .withColumn(out, F.greatest(F.col("_run"), F.col("_carry")))
            .drop("_run", "_carry"))


def asof_latest(probes: DataFrame, records: DataFrame, key: str, probe_time: str,
                record_time: str, record_order: str, value: str, out: str = "_asof",
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``out`` to each probe: the record of the same key deciding at probe time.

    The deciding record is the one with the greatest ``record_order`` among
    the key's records with ``record_time <= probe_time``.  ``out`` is a
    struct ``(order, value)``: null when no record qualifies, and with a null
    ``value`` when the deciding record carries none (a delete).  ``record_order``
    is a number without ties within a key.

    Probes and records are merged into one time-ordered sequence per key and
    scanned once with a running maximum; records win ties with probes.  Both
    sides are bucketed by time, so a hot key spreads over many tasks.
    Replayed copies (identical rows) on either side are dropped inside the
    same shuffle, so callers can pass raw log rows.
    """
    value_type = dict(records.dtypes)[value]
    order_type = dict(records.dtypes)[record_order]
    p = probes.select("*", F.col(probe_time).cast("long").alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(order_type).alias("_ro"), F.lit(None).cast(value_type).alias("_rv"))
    r = records.select(F.col(key), F.col(record_time).cast("long").alias("_t"), F.lit(0).alias("_kind"),
                       F.col(record_order).alias("_ro"), F.col(value).alias("_rv"))
    merged = p.unionByName(r, allowMissingColumns=True)
    buckets = order_buckets(merged, "_t", rows_per_bucket)
    merged = distinct_by_seq_within(merged.withColumn("_b", buckets.of()), [key, "_b"], buckets)
    # Within a bucket: the greatest record order so far and that record's value.
    upto = Window.partitionBy(key, "_b").orderBy("_t", "_kind").rowsBetween(_UNBOUNDED, 0)
    local = (merged.select("*", F.max("_ro").over(upto).alias("_lo"),
                           F.max_by("_rv", "_ro").over(upto).alias("_lv"))
             .where(F.col("_kind") == 1))
    # Carry-in: the same over all earlier buckets of the key (max_by keeps a
    # null value of the winning record, which is how deletes stay visible).
    # The per-bucket aggregate reads the shuffle the window uses.
    # Counting the probes' doubles, which are no part of what copies are told by, keeps them in that shuffle: without
    # them it would be another one.
    doubles = [F.count(c) for c, t in probes.dtypes if t == "double"]
    per = merged.groupBy(key, "_b").agg(F.max("_ro").alias("_po"), F.max_by("_rv", "_ro").alias("_pv"),
                                        sum(doubles, F.lit(0)).alias("_held")).where("_held >= 0")
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(_UNBOUNDED, -1)
    carry = per.select(key, "_b", F.max("_po").over(earlier).alias("_co"),
                       F.max_by("_pv", "_po").over(earlier).alias("_cv"))
    joined = local.join(carry, [key, "_b"], "left")
    use_local = F.col("_lo").isNotNull() & (F.col("_co").isNull() | (F.col("_lo") > F.col("_co")))
    order = F.when(use_local, F.col("_lo")).otherwise(F.col("_co"))
    chosen = F.when(use_local, F.col("_lv")).otherwise(F.col("_cv"))
    decided = F.when(order.isNotNull(), F.struct(order.alias("order"), chosen.alias("value")))
    return (joined.withColumn(out, decided)
            .drop("_t", "_kind", "_ro", "_rv", "_b", "_lo", "_lv", "_co", "_cv"))
