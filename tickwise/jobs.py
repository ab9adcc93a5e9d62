"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads the tables it needs from ``base`` (one ``<name>.parquet``
per table) and returns a DataFrame.  Jobs that publish or maintain tables
write them under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import GRACE_MS, RETENTION_MS, ROWS_PER_BUCKET, WINDOW_MS
from tickwise.operators import ingest as ing
from tickwise.operators.joins import bounded_lookup
from tickwise.operators import leverage as lev
from tickwise.operators import monitoring, prices, replay
from tickwise.operators import quotes as qt
from tickwise.operators import services as svc
from tickwise.operators import store as st
from tickwise.operators import windows as win
from tickwise.plans.backfill import PROCESSED, run_backfill
from tickwise.plans.summary import symbol_summary as _symbol_summary
from tickwise.schemas import QUOTE_LOG, STOCK_QUOTE, WINDOW_UPDATES, _schema
from tickwise.session import scratch_path, use_utc
from tickwise.sources import avro
from tickwise.sources.logs import (distinct_records, leverage_rows, quotes, read_table,
                                   valid_quotes)
from tickwise.sources.messages import load_messages
from tickwise.sources.sinks import CommittedTable, next_version
from pyspark.sql.types import LongType, StringType

# Default instant for as-of reconstructions and past-minutes counts:
# 2025-06-06T16:00:00Z.
DEFAULT_NOW_MS = 1_749_225_600_000
DEFAULT_MINUTES = 10
# Default interval for interval counts: the 2025-06-06 trading session,
# 13:30 to 20:00 UTC.
DEFAULT_FROM_MS = 1_749_216_600_000
DEFAULT_TO_MS = 1_749_240_000_000


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def _timed(spark: SparkSession, base: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    return win.quotes_with_stream_time(_read(spark, base, "quote_log"), GRACE_MS, WINDOW_MS,
                                       rows_per_bucket)


# Windows and counts over the quote log -------------------------------------

def count_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Quotes per symbol in 30 s tumbling windows of publish time."""
    return win.count_per_window(quotes(_read(spark, base, "quote_log"), ["symbol", "record_ms"]))


def count_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Total quotes per symbol (late ones included)."""
    return quotes(_read(spark, base, "quote_log"), ["symbol"]).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("count"))


def window_counts_on_time(spark: SparkSession, base: str) -> DataFrame:
    """Window counts without the records that arrived after their window closed."""
    return win.window_counts_on_time(_timed(spark, base))


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Quotes refused by the window counts, with the stream time that closed them."""
    return win.late_records(_timed(spark, base))


def total_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's running total after every quote."""
    return win.total_count_changelog(_read(spark, base, "quote_log"))


def window_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Each window's running count after every counted quote."""
    return win.window_count_changelog(_timed(spark, base))


def window_total_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: total = windowed + late."""
    return win.window_total_reconcile(_timed(spark, base))


def route_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Quotes per route branch and window."""
    return win.route_window_counts(quotes(_read(spark, base, "quote_log"), ["symbol", "record_ms"]))


def approx_active_symbols_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct quoting symbols per window."""
    return win.approx_active_symbols_per_window(valid_quotes(_read(spark, base, "quote_log")))


def approx_heavy_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Symbols holding at least 1 % of all quotes."""
    return win.heavy_symbols(quotes(_read(spark, base, "quote_log"), ["symbol"]))


def symbol_summary(spark: SparkSession, base: str) -> DataFrame:
    """One overview row per quoted symbol."""
    return _symbol_summary(_timed(spark, base), leverage_rows(_read(spark, base, "leverage_log")))


# Per-quote projections and checks ------------------------------------------

def quote_log_distinct(spark: SparkSession, base: str) -> DataFrame:
    """The quote log without replayed copies, all columns unchanged."""
    return distinct_records(_read(spark, base, "quote_log"))


def log_record_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quote-log records with a null key or value, set aside with a reason.

    The quarantined records are written with all their columns; the job
    returns (seq, reason).
    """
    bad = qt.quarantine_reasons(_read(spark, base, "quote_log"))
    table = CommittedTable(spark, scratch_path(spark, "quote_quarantine"))
    table.write(bad, next_version(table), skip_committed=False)
    schema = _schema(*[(f.name, f.dataType, True) for f in QUOTE_LOG.fields],
                     ("reason", StringType(), True))
    return table.read(schema, latest_only=True).select("seq", "reason")


def processed_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quotes in the processed shape, leverage empty."""
    return qt.processed_quotes(quotes(_read(spark, base, "quote_log"),
                                         ["symbol", "tradeValue", "tradeTime"]))


def route_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each quote's route branch."""
    return qt.route_quotes(quotes(_read(spark, base, "quote_log"), ["symbol"]))


def route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Quotes per route branch."""
    return qt.route_counts(quotes(_read(spark, base, "quote_log"), ["symbol"]))


def key_payload_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Quotes whose key differs from the payload symbol."""
    return qt.key_payload_mismatch(quotes(_read(spark, base, "quote_log"), ["symbol", "payload_symbol"]))


def symbol_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Symbols that differ only in letter case."""
    return qt.symbol_case_variants(quotes(_read(spark, base, "quote_log"), ["symbol"]))


def log_replay_audit(spark: SparkSession, base: str) -> DataFrame:
    """Seqs that landed more than once in each of the four logs."""
    parts = [qt.replay_copies(_read(spark, base, name), name)
             for name in ("quote_log", "leverage_log", "window_updates", "total_updates")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_archive_avro(spark: SparkSession, base: str) -> DataFrame:
    """Stores the quote, leverage and window records as Avro and reads the quotes back."""
    quote_records = distinct_records(_read(spark, base, "quote_log"))
    path = scratch_path(spark, "avro_archive")
    avro.archive_logs(quote_records, distinct_records(_read(spark, base, "leverage_log")),
                      distinct_records(_read(spark, base, "window_updates")), path)
    back = avro.read_avro(spark, f"{path}/quotes")
    return avro.typed(back, quote_records).select(*QUOTE_LOG.fieldNames())


def processed_quotes_avro(spark: SparkSession, base: str) -> DataFrame:
    """Stores every quote with the leverage in force as Avro, by route branch, and reads them all back."""
    processed = enrich_asof(spark, base)
    path = scratch_path(spark, "processed_avro")
    avro.archive_processed(processed, path)
    back = avro.read_avro(spark, path)
    return back.select("seq", "route", *[F.col(c).cast(t) for c, t in processed.dtypes if c != "seq"])


# Prices and monitoring ------------------------------------------------------

def symbol_price_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Quotes whose price is zero, negative or far above their symbol's median."""
    return prices.price_anomalies(_read(spark, base, "quote_log"))


def price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Open, high, low and close per symbol and 30 s window, without faulty prices."""
    return prices.price_bars(_read(spark, base, "quote_log"))


def market_snapshot(spark: SparkSession, base: str, at_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Each symbol's price, change, day range and leverage at ``at_ms``."""
    return prices.market_snapshot(_read(spark, base, "quote_log"), leverage_table_as_of(spark, base, at_ms), at_ms)


def publish_delay_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hour by hour, how long quotes take from trade to publication."""
    return monitoring.publish_delays(quotes(_read(spark, base, "quote_log"), ["symbol", "tradeTime", "record_ms"]))


def unusual_activity(spark: SparkSession, base: str, threshold: float = 6, least: float = 5) -> DataFrame:
    """Hours in which a symbol was quoted far more or less than usual."""
    return monitoring.unusual_activity(quotes(_read(spark, base, "quote_log"), ["symbol", "record_ms"]), threshold, least)


def request_retry_audit(spark: SparkSession, base: str) -> DataFrame:
    """Accepted quote requests that repeat an earlier body within a minute, in both request logs."""
    def audited(name: str) -> DataFrame:
        parsed = ing.parse_quote_requests(_read(spark, base, name))
        found = monitoring.retries(ing.accepted_requests(parsed))
        return found.select(F.lit(name).alias("log"), "request_id", "retry_of", "delay_ms")
    return audited("quote_requests").unionByName(audited("gateway_requests"))


# Leverage --------------------------------------------------------------------

def _lev_records(spark: SparkSession, base: str) -> DataFrame:
    return leverage_rows(_read(spark, base, "leverage_log"))


def enrich_latest(spark: SparkSession, base: str) -> DataFrame:
    """Every quote with its symbol's current leverage, or null."""
    table = bounded_lookup(lev.latest_leverage(_lev_records(spark, base)))
    q = quotes(_read(spark, base, "quote_log"), ["symbol", "tradeValue", "tradeTime"])
    return q.join(table, "symbol", "left").select("seq", "symbol", "tradeValue", "tradeTime",
                                                  "leverage")


def leverage_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity periods of each symbol's leverage."""
    return lev.leverage_history(_lev_records(spark, base))


def leverage_table_as_of(spark: SparkSession, base: str, at_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """The leverage table as it stood at ``at_ms``."""
    return lev.leverage_table_as_of(_lev_records(spark, base), at_ms)


def lookup_leverage(spark: SparkSession, base: str) -> DataFrame:
    """Current leverage of every symbol requested on the leverage endpoint."""
    requested = _read(spark, base, "read_requests").where(F.col("kind") == "leverage")
    return lev.lookup_leverage(requested, lev.latest_leverage(_lev_records(spark, base)))


def leverage_lookup_service(spark: SparkSession, base: str) -> DataFrame:
    """Each leverage read request answered as of the moment it was made."""
    requests = (_read(spark, base, "read_requests").where(F.col("kind") == "leverage")
                .select("request_id", "symbol", "requested_ms"))
    return lev.leverage_at_request(requests, _lev_records(spark, base))


def _arrived(spark: SparkSession, base: str) -> DataFrame:
    raw = valid_quotes(_read(spark, base, "quote_log")).select("seq", "symbol", "record_ms")
    return lev.leverage_at_arrival(raw, _lev_records(spark, base))


def leverage_coverage_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Per route, quotes with and without a leverage at arrival."""
    return lev.leverage_coverage_by_route(_arrived(spark, base))


def leverage_miss_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Why each quote got no leverage at arrival."""
    return lev.leverage_miss_reasons(_arrived(spark, base), _lev_records(spark, base))


def quote_topology_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Batch replay of the dataflow; returns the processed quotes it wrote.

    A rerun with the same ``out`` replaces the outputs.
    """
    tables = run_backfill(spark, _read(spark, base, "quote_log"), _read(spark, base, "leverage_log"),
                          out or scratch_path(spark, "backfill"))
    return tables["processed"].read(PROCESSED, latest_only=True)


# The window store and changelogs ----------------------------------------------

def count_in_interval(spark: SparkSession, base: str, from_ms: int = DEFAULT_FROM_MS,
                      to_ms: int = DEFAULT_TO_MS) -> DataFrame:
    """Stored window counts summed per symbol over window starts in [from_ms, to_ms]."""
    return st.count_in_interval(_read(spark, base, "window_updates"), from_ms, to_ms)


def count_past_minutes(spark: SparkSession, base: str, now_ms: int = DEFAULT_NOW_MS,
                       minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Quotes per symbol in the stored windows of the past minutes."""
    return st.count_past_minutes(_read(spark, base, "window_updates"), now_ms, minutes)


def retained_windows(spark: SparkSession, base: str, stream_ms: int | None = None) -> DataFrame:
    """Stored windows still queryable at ``stream_ms`` (default: the changelog's last emission).

    The store is written partitioned by day; retention reads only the days
    that can hold retained windows (older days go whole) and writes the
    retained windows as the store's next version.
    """
    updates = _read(spark, base, "window_updates")
    if stream_ms is None:
        stream_ms = updates.agg(F.max("record_ms").alias("m")).first()["m"] or 0
    table = CommittedTable(spark, scratch_path(spark, "window_store"))
    store = st.window_store(updates).withColumn("day", st.day_of("startTime"))
    table.write(store, next_version(table), partition_by=["day"], skip_committed=False)
    schema = _schema(*[(f.name, f.dataType, True) for f in WINDOW_UPDATES.fields
                       if f.name in ("symbol", "startTime", "endTime", "count")],
                     ("day", LongType(), True))
    cut = int(stream_ms) - RETENTION_MS
    stored = table.read(schema, latest_only=True)
    kept = stored.where((F.col("day") >= F.lit(cut // 86_400_000)) & (F.col("startTime") > F.lit(cut)))
    table.write(kept, next_version(table), partition_by=["day"], skip_committed=False)
    return table.read(schema, latest_only=True).select("symbol", "startTime", "endTime", "count")


def window_store_as_of(spark: SparkSession, base: str, at_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """The queryable window store as it stood at ``at_ms``."""
    return st.window_store_as_of(_read(spark, base, "window_updates"), at_ms)


def window_changelog_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Window-changelog updates that break its rules; broken updates are quarantined."""
    found = st.changelog_anomalies(_read(spark, base, "window_updates"))
    table = CommittedTable(spark, scratch_path(spark, "window_changelog_quarantine"))
    table.write(found, next_version(table), skip_committed=False)
    schema = _schema(*[(f.name, f.dataType, True) for f in WINDOW_UPDATES.fields],
                     ("problem", StringType(), True))
    return table.read(schema, latest_only=True).select("seq", "symbol", "startTime", "problem")


def compact_total_changelog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each symbol's last published total, written as a new version of the snapshot in ``out``."""
    table = CommittedTable(spark, out or scratch_path(spark, "total_counts_compacted"))
    table.write(st.compact_totals(_read(spark, base, "total_updates")), next_version(table),
                skip_committed=False)
    schema = _schema(("symbol", StringType(), True), ("count", LongType(), True))
    return table.read(schema, latest_only=True)


def changelog_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Last published total against the sum of last published window counts."""
    return st.changelog_reconcile(_read(spark, base, "total_updates"),
                                  _read(spark, base, "window_updates"))


def fetch_windows(spark: SparkSession, base: str) -> DataFrame:
    """The windows the store returned for each past-minutes request at request time."""
    requests = svc.count_requests(_read(spark, base, "read_requests"))
    return svc.fetch_windows(requests, _read(spark, base, "window_updates"))


def recent_count_service(spark: SparkSession, base: str) -> DataFrame:
    """Each past-minutes request answered from the store as it stood at request time."""
    requests = svc.count_requests(_read(spark, base, "read_requests"))
    fetched = svc.fetch_windows(requests, _read(spark, base, "window_updates"))
    return svc.sum_per_request(requests, fetched)


def recent_count_from_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Past-minutes requests answered from on-time window counts built from the quote log."""
    requests = svc.count_requests(_read(spark, base, "read_requests"))
    store = win.window_counts_on_time(_timed(spark, base))
    fetched = svc.fetch_static_windows(requests, store)
    return svc.sum_per_request(requests, fetched)


# Request ingest -------------------------------------------------------------------

def quote_reject_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Rejected quote requests with the first check they fail."""
    parsed = ing.parse_quote_requests(_read(spark, base, "quote_requests"))
    return ing.rejects(parsed).select("request_id", "reason")


def leverage_reject_reasons(spark: SparkSession, base: str, alias: bool = False) -> DataFrame:
    """Rejected leverage requests with the first check they fail."""
    parsed = ing.parse_leverage_requests(_read(spark, base, "leverage_requests"), alias)
    return ing.rejects(parsed).select("request_id", "reason")


def request_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted quote submissions per symbol in 30 s windows of arrival time."""
    parsed = ing.parse_quote_requests(_read(spark, base, "quote_requests"))
    return ing.request_window_counts(ing.accepted_quotes(parsed), WINDOW_MS)


def request_latest_leverage(spark: SparkSession, base: str, alias: bool = False) -> DataFrame:
    """The leverage each symbol holds after all accepted submissions, in arrival order."""
    parsed = ing.parse_leverage_requests(_read(spark, base, "leverage_requests"), alias)
    return ing.latest_from_requests(ing.accepted_leverage(parsed))


def application_replay(spark: SparkSession, base: str) -> DataFrame:
    """The reply that the application would have given to each recorded read request."""
    quotes_in = ing.accepted_quotes(ing.parse_quote_requests(_read(spark, base, "quote_requests")))
    updates = ing.accepted_leverage(ing.parse_leverage_requests(_read(spark, base, "leverage_requests")))
    return replay.replies(_read(spark, base, "read_requests"), quotes_in, updates)


def load_quote_messages(spark: SparkSession, messages: DataFrame, schema_id: int = 1) -> DataFrame:
    """Quote messages (seq, symbol, value) as typed rows; those with a problem are also set aside with their bytes."""
    loaded = load_messages(messages.withColumnRenamed("symbol", "key"), STOCK_QUOTE, schema_id)
    quarantine = CommittedTable(spark, scratch_path(spark, "message_quarantine"))
    quarantine.write(loaded.where("problem is not null").select("seq", "key", "value", "problem"), next_version(quarantine))
    return loaded.select("seq", F.col("key").alias("symbol"), F.col("symbol").alias("payload_symbol"), "tradeValue", "tradeTime", "problem")


# Streaming jobs ---------------------------------------------------------------------
# Each reads its logs as file streams from ``base``, runs until it has caught up
# with the files present, and returns the table it maintains or publishes, read
# back.  With ``out``, a later run of the job resumes where this one stopped.

def _stream(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None):
    from tickwise.streaming.common import stream_source
    use_utc(spark)
    # As a pattern, the path stands for a single file and for a folder of part files alike.
    return stream_source(spark, f"{base.rstrip('/')}/{name}.parque[t]", name, files_per_trigger)


def _folders(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    """Where a job writes, and the checkpoint inside: ``out``, which a later run resumes, or a new folder."""
    root = out.rstrip("/") if out else scratch_path(spark, name)
    return root, f"{root}/_checkpoints"


def total_counts_publish(spark: SparkSession, base: str, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Live totals per symbol, resolved to each symbol's last published total."""
    from tickwise.streaming.publish import publish_totals, published_totals
    root, ck = _folders(spark, "total_counts", out)
    sink = publish_totals(spark, _stream(spark, base, "quote_log", files_per_trigger), root, ck)
    return published_totals(sink)


def stream_total_changelog(spark: SparkSession, base: str, out: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """The running-total changelog: changed totals per micro-batch, with the batch id."""
    from tickwise.streaming.publish import TOTALS, publish_totals
    root, ck = _folders(spark, "total_changelog", out)
    return publish_totals(spark, _stream(spark, base, "quote_log", files_per_trigger), root, ck).read(TOTALS)


def window_counts_publish(spark: SparkSession, base: str, out: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Live 30 s window counts, resolved to the last revision per (symbol, startTime)."""
    from tickwise.streaming.publish import publish_window_counts, published_windows
    root, ck = _folders(spark, "window_counts", out)
    return published_windows(publish_window_counts(spark, _stream(spark, base, "quote_log", files_per_trigger), root, ck))


def stream_late_records(spark: SparkSession, base: str, out: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Side stream of the quotes refused by the live window counts."""
    from tickwise.streaming.publish import LATE, publish_late_records
    root, ck = _folders(spark, "late_records", out)
    return publish_late_records(spark, _stream(spark, base, "quote_log", files_per_trigger), root, ck).read(LATE)


def leverage_table_sync(spark: SparkSession, base: str, out: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The leverage table maintained from the leverage log stream."""
    from tickwise.streaming.tables import leverage_table, sync_leverage_table
    root, ck = _folders(spark, "leverage_table", out)
    return leverage_table(spark, sync_leverage_table(spark, _stream(spark, base, "leverage_log", files_per_trigger), root, ck))


def window_store_sync(spark: SparkSession, base: str, out: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The window store maintained from the published window changelog stream."""
    from tickwise.streaming.tables import sync_window_store, window_store
    root, ck = _folders(spark, "window_store_sync", out)
    return window_store(spark, sync_window_store(spark, _stream(spark, base, "window_updates", files_per_trigger), root, ck))


def quote_topology_stream(spark: SparkSession, base: str, out: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """The whole quote dataflow as streams; returns the processed quotes it published."""
    from tickwise.streaming.topology import run_topology
    root, ck = _folders(spark, "topology", out)
    made = run_topology(spark, lambda: _stream(spark, base, "quote_log", files_per_trigger),
                       _stream(spark, base, "leverage_log", files_per_trigger), root, ck)
    from tickwise.streaming.topology import PROCESSED as STREAM_PROCESSED
    return made["processed"].read(STREAM_PROCESSED).select(
        "seq", "symbol", "tradeValue", "tradeTime", "leverage", "route")


def stream_leverage_lookup(spark: SparkSession, base: str, out: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Leverage read requests answered as they arrive against the live leverage table."""
    from tickwise.streaming.tables import sync_leverage_table
    from tickwise.streaming.topology import LEVERAGE_ANSWERS, answer_leverage_requests
    root, ck = _folders(spark, "leverage_service", out)
    table = sync_leverage_table(spark, _stream(spark, base, "leverage_log", files_per_trigger), f"{root}/table", f"{ck}/table")
    answers = answer_leverage_requests(spark, _stream(spark, base, "read_requests", files_per_trigger), table,
                                       f"{root}/answers", f"{ck}/answers")
    return answers.read(LEVERAGE_ANSWERS).select("request_id", "symbol", "leverage")


def stream_recent_counts(spark: SparkSession, base: str, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Past-minutes requests answered as they arrive against the live window store."""
    from tickwise.streaming.publish import publish_window_counts, published_windows
    from tickwise.streaming.topology import COUNT_ANSWERS, answer_count_requests
    root, ck = _folders(spark, "count_service", out)
    windows = publish_window_counts(spark, _stream(spark, base, "quote_log", files_per_trigger), f"{root}/windows",
                                    f"{ck}/windows")
    answers = answer_count_requests(spark, _stream(spark, base, "read_requests", files_per_trigger),
                                    lambda: published_windows(windows), f"{root}/answers",
                                    f"{ck}/answers")
    return answers.read(COUNT_ANSWERS).select("request_id", "symbol", "count", "start", "end")


def quote_ingest(spark: SparkSession, base: str, out: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Validated quote requests appended to a quote log; returns the accepted records."""
    from tickwise.streaming.topology import QUOTE_LOG_OUT, ingest_requests
    root, ck = _folders(spark, "quote_ingest", out)
    log = ingest_requests(spark, _stream(spark, base, "quote_requests", files_per_trigger), "quote", root, ck)
    return log.read(QUOTE_LOG_OUT).select("request_id", "symbol", "tradeValue", "tradeTime",
                                          "record_ms")


def leverage_ingest(spark: SparkSession, base: str, alias: bool = False, out: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Validated leverage requests appended to a leverage log; returns the accepted updates."""
    from tickwise.streaming.topology import LEVERAGE_LOG_OUT, ingest_requests
    root, ck = _folders(spark, "leverage_ingest", out)
    log = ingest_requests(spark, _stream(spark, base, "leverage_requests", files_per_trigger), "leverage", root, ck,
                          alias=alias)
    return log.read(LEVERAGE_LOG_OUT).select("request_id", "symbol", "leverage", "record_ms")


def submission_dataflow(spark: SparkSession, base: str, out: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The whole application on both request logs; returns the processed quotes it stored, by request."""
    from tickwise.streaming.submissions import PROCESSED as SUBMITTED, take_submissions
    root, ck = _folders(spark, "submissions", out)
    kept = take_submissions(spark, _stream(spark, base, "quote_requests", files_per_trigger),
                            _stream(spark, base, "leverage_requests", files_per_trigger), root, ck)
    kept.finish()
    return kept.processed.read(SUBMITTED).select("request_id", "symbol", "tradeValue", "tradeTime", "leverage", "route")


def backfill_handover(spark: SparkSession, base: str, cut_seq: int | None = None, out: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Loads the quote log up to ``cut_seq`` in batch, goes on live; each symbol's total at the handover and at the end."""
    from tickwise.streaming.handover import load_history, middle_of, totals_at_handover
    from tickwise.streaming.publish import published_totals
    from tickwise.streaming.topology import run_topology
    root, ck = _folders(spark, "handover", out)
    log = _read(spark, base, "quote_log")
    load_history(spark, log, _read(spark, base, "leverage_log"), middle_of(log) if cut_seq is None else cut_seq, root)
    made = run_topology(spark, lambda: _stream(spark, base, "quote_log", files_per_trigger),
                        _stream(spark, base, "leverage_log", files_per_trigger), root, ck)
    history = totals_at_handover(spark, root).withColumnRenamed("count", "history")
    return (published_totals(made["totals"]).join(history, "symbol", "left")
            .select("symbol", F.coalesce("history", F.lit(0)).cast("long").alias("history"), "count"))


# Dataflow building blocks ----------------------------------------------------------

def quote_source(spark: SparkSession, base: str) -> DataFrame:
    """The quote log as stored, with its fixed schema (copies and bad records included)."""
    return _read(spark, base, "quote_log")


def leverage_source(spark: SparkSession, base: str) -> DataFrame:
    """The leverage log as stored, deletes (null leverage) included."""
    return _read(spark, base, "leverage_log")


def latest_leverage(spark: SparkSession, base: str) -> DataFrame:
    """The final leverage table: last record per symbol, deleted symbols left out."""
    return lev.latest_leverage(_lev_records(spark, base))


def enrich_asof(spark: SparkSession, base: str) -> DataFrame:
    """Every quote with the leverage in force when it was published."""
    raw = valid_quotes(_read(spark, base, "quote_log")).select(
        "seq", "symbol", "tradeValue", "tradeTime", "record_ms")
    arrived = lev.leverage_at_arrival(raw, _lev_records(spark, base))
    return arrived.select("seq", "symbol", "tradeValue", "tradeTime", "leverage")
