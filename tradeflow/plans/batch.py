"""The batch jobs of the trade pipeline, as compositions of operators,
sources and sinks. Each takes DataFrames and target locations from the
caller and returns what it wrote, read back."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tradeflow.functions.json import is_valid_json
from tradeflow.functions.time import RUN_ID_FORMAT, run_id_for
from tradeflow.operators.archive import compact_by_day, compaction_report
from tradeflow.operators.known import FILTERS, day_filters, without_known
from tradeflow.operators.ledger import typed_ledger
from tradeflow.operators.normalize import bitfinex_trades, convert_feeds, poloniex_trades
from tradeflow.operators.quality import numeric_reason
from tradeflow.operators.stats import restate_run_statistics, trade_statistics
from tradeflow.schemas import LEDGER_COLUMNS, STATS_COLUMNS, TRADE_COLUMNS
from tradeflow.session import path_exists, remove_folder, shared_root
from tradeflow.sinks import jdbc
from tradeflow.sinks.snapshot import append_partitioned, read_archive, read_or_empty, read_snapshot, write_partitioned, write_runs, write_snapshot
from tradeflow.sources.http import fetch_payloads
from tradeflow.sources.payloads import land_payloads, malformed_bodies, read_landed, scan_records


def hourly_conversion(
    spark: SparkSession, bitfinex: DataFrame, poloniex: DataFrame, archive_path: str, run_ts: datetime
) -> DataFrame:
    """Convert both landing areas (map, distinct per feed, union) and archive
    the result as the run's Snappy Parquet snapshot; returns the snapshot."""
    run_id = run_id_for(run_ts)
    write_snapshot(convert_feeds(bitfinex, poloniex), archive_path, run_id)
    return read_snapshot(spark, archive_path, run_id)


def publish_statistics(
    spark: SparkSession,
    trades: DataFrame,
    run_ts: datetime,
    url: str,
    table: str = "statistic",
    mode: str = "append",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Write a run's statistics to their own table (``mode`` append,
    overwrite or error); returns the table read back. With ``mode`` once, rows are
    appended whole or not at all, and a repeated run appends none."""
    statistics = trade_statistics(trades, run_ts)
    if mode == "once":
        jdbc.append_statistics(statistics, url, table, f"statistics-{run_id_for(run_ts)}", properties)
    else:
        jdbc.write_table(statistics, url, table, mode, properties)
    return jdbc.read_table(spark, url, table, properties).select(*STATS_COLUMNS)


def convert_and_publish(
    spark: SparkSession,
    bitfinex: DataFrame,
    poloniex: DataFrame,
    archive_path: str,
    run_ts: datetime,
    url: str,
    table: str = "statistic",
    mode: str = "append",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The full batch job: convert, archive the run's snapshot, compute the
    statistics from the snapshot just written (a columnar read instead of a
    second pass over the landing data) and write them to the serving table.
    Returns the table read back."""
    trades = hourly_conversion(spark, bitfinex, poloniex, archive_path, run_ts)
    return publish_statistics(spark, trades, run_ts, url, table, mode, properties)


def ledger_load(
    spark: SparkSession,
    trades: DataFrame,
    url: str,
    staging_path: str,
    table: str = "ledger",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append typed ledger rows, one per trade row, to the ledger table,
    which is kept apart from the statistics table; the database assigns ids.

    The rows are first written to Parquet at ``staging_path``; the database
    append and the returned rows (those appended, without ids) both read that
    copy, so the conversion runs once and nothing is read back through a
    single database connection."""
    typed_ledger(trades).write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    jdbc.append_ledger(staged, url, table, properties)
    return staged.select(*LEDGER_COLUMNS)


def run_hour(landed_at: str = "landed_at"):
    """The hourly run that reads an object: the first full hour strictly
    after it landed (landed in [H - 1 hour, H))."""
    return F.date_trunc("hour", F.col(landed_at)) + F.expr("INTERVAL 1 HOUR")


def hourly_runs_backfill(
    spark: SparkSession, bitfinex: DataFrame, poloniex: DataFrame, archive_path: str
) -> DataFrame:
    """Replay the hourly job over history: every landed row goes to its run,
    each run converts its own rows (distinct per run and feed), and all runs
    are archived in one write, one snapshot per run id. Re-running replaces
    only the runs written. Returns the archive."""
    run_id = F.date_format(run_hour(), RUN_ID_FORMAT).alias("run_id")
    b = bitfinex_trades(bitfinex.select(run_id, *bitfinex.columns), "run_id").distinct()
    p = poloniex_trades(poloniex.select(run_id, *poloniex.columns), "run_id").distinct()
    write_runs(b.unionByName(p), archive_path)
    return read_archive(spark, archive_path).select("run_id", *TRADE_COLUMNS)


def landed_json_runs(
    spark: SparkSession, payloads: DataFrame, landing_root: str, archive_path: str, url: str, table: str = "statistic",
    properties: dict[str, str] | None = None, run_ts: datetime | None = None, remove_landed: bool = False,
) -> DataFrame:
    """The hourly job on JSON objects, run after run: land each response body as
    its own object, convert the objects of every run, archive one snapshot per
    run and append the runs' statistics, labelled with their hour, to the
    serving table, which is returned.

    An object belongs to the first full hour after it was fetched; ``run_ts``
    limits the job to that hour's run. Objects go to a new folder of this call
    inside ``landing_root``; with ``remove_landed`` that folder is removed once
    the snapshots are committed. Repeating a run replaces its own snapshot only,
    but appends its statistics again."""
    run_id = F.date_format(run_hour("fetched_at"), RUN_ID_FORMAT)
    due = payloads.withColumn("run_id", run_id)
    if run_ts:
        due = due.where(F.col("run_id") == run_id_for(run_ts)[:11] + "0000")
    folder = f"{landing_root.rstrip('/')}/{uuid.uuid4().hex}"
    land_payloads(due, folder, "run_id")
    landed = read_or_empty(spark, folder, "value string, feed string, run_id string", source="text").withColumnRenamed("value", "body")
    b = bitfinex_trades(scan_records(landed, "bitfinex", key="run_id"), "run_id").distinct()
    p = poloniex_trades(scan_records(landed, "poloniex", key="run_id"), "run_id").distinct()
    trades, due_runs = b.unionByName(p).persist(StorageLevel.MEMORY_AND_DISK), landed.select("run_id").distinct()
    try:
        write_runs(trades, archive_path)
        for run in due_runs.join(trades, "run_id", "left_anti").collect():  # hours without a trade
            write_snapshot(trades.drop("run_id").limit(0), archive_path, run.run_id)
    finally:
        trades.unpersist()
    written = read_archive(spark, archive_path).join(due_runs, "run_id", "left_semi")
    jdbc.write_table(restate_run_statistics(written).select(*STATS_COLUMNS), url, table, "append", properties)
    if remove_landed:
        remove_folder(spark, folder)
    return jdbc.read_table(spark, url, table, properties).select(*STATS_COLUMNS)


def archive_new_trades(
    spark: SparkSession, earlier: DataFrame, bitfinex: DataFrame, poloniex: DataFrame, archive_path: str
) -> DataFrame:
    """Archive, run after run, only the trade rows that no run has archived yet:
    neither in ``earlier``, an archive that is left as it is, nor at
    ``archive_path``. A row goes to the first hourly run that landed it. Returns
    the archive at ``archive_path``; repeating a run adds nothing.

    Bitmaps of all archived rows are kept in ``<archive_path>/_filters``. They are
    written before the rows, so a run that breaks off between the two loses none
    and doubles none when repeated."""
    shared_root(spark)
    filters = f"{archive_path.rstrip('/')}/_filters"
    if not path_exists(spark, f"{filters}/earlier/_SUCCESS"):
        day_filters(earlier).write.mode("overwrite").parquet(f"{filters}/earlier")
    run_id = F.date_format(run_hour(), RUN_ID_FORMAT).alias("run_id")
    b = bitfinex_trades(bitfinex.select(run_id, *bitfinex.columns), "run_id")
    p = poloniex_trades(poloniex.select(run_id, *poloniex.columns), "run_id")
    landed = b.unionByName(p).groupBy(*TRADE_COLUMNS).agg(F.min("run_id").alias("run_id"))
    known = read_or_empty(spark, f"{filters}/earlier", FILTERS).unionByName(read_or_empty(spark, f"{filters}/added", FILTERS))
    archived = earlier.select(*TRADE_COLUMNS).unionByName(read_archive(spark, archive_path).select(*TRADE_COLUMNS))
    new = without_known(landed, archived, known).checkpoint()
    day_filters(new).write.mode("append").parquet(f"{filters}/added")
    append_partitioned(new, archive_path, "run_id")
    return read_archive(spark, archive_path).select("run_id", *TRADE_COLUMNS)


def snapshot_run(
    spark: SparkSession, bitfinex: DataFrame, poloniex: DataFrame, archive_path: str, run_ts: datetime
) -> DataFrame:
    """Archive one run's converted trades into an existing archive,
    replacing only that run's partition; returns the whole archive."""
    write_snapshot(convert_feeds(bitfinex, poloniex), archive_path, run_id_for(run_ts))
    return read_archive(spark, archive_path).select("run_id", *TRADE_COLUMNS)


def numeric_quarantine(
    spark: SparkSession, tagged_trades: DataFrame, trades_path: str, quarantine_path: str
) -> DataFrame:
    """Split trades (with ``feed``) into rows whose price and amount are
    numbers, written to the trade table, and the rest, written with their
    reason to a quarantine table. Returns both, read back, with ``reason``
    NULL for valid rows. Classified rows are persisted so the two writes
    share one computation; a lost block is recomputed from lineage."""
    classified = tagged_trades.withColumn("reason", numeric_reason()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(trades_path)
        classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    valid = spark.read.parquet(trades_path).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(quarantine_path))


def archive_compaction(spark: SparkSession, archive: DataFrame, compacted_path: str) -> DataFrame:
    """Rewrite the per-run archive as one deduplicated partition per trade
    day at ``compacted_path`` and report rows per day before and after.

    The source archive is left in place: the caller switches readers to the
    new layout, and retires the run partitions, only after this write has
    committed."""
    write_partitioned(compact_by_day(archive), compacted_path, "day")
    compacted = (spark.read.schema("exchange string, date string, type string, amount string, "
                                   "price string, day string").parquet(compacted_path))
    return compaction_report(archive, compacted)


def quarantine_malformed(
    spark: SparkSession, payloads: DataFrame, quarantine_path: str, records_path: str
) -> DataFrame:
    """Write bodies that are not valid JSON to a quarantine table and scan
    the remaining bodies as usual (records of both feeds, with ``feed``, to
    ``records_path``). Returns the quarantine table."""
    bad = malformed_bodies(payloads).select("payload_id", "feed", "status", "body")
    bad.write.mode("overwrite").parquet(quarantine_path)
    good = payloads.where(is_valid_json("body"))
    for feed in ("bitfinex", "poloniex"):
        scan_records(good, feed).write.mode("overwrite").parquet(f"{records_path}/feed={feed}")
    return spark.read.parquet(quarantine_path)


def minute_ingestion(
    spark: SparkSession, feeds: DataFrame, landing_root: str, poll_log_path: str, timeout: float = 10.0
) -> DataFrame:
    """The per-minute job: GET each active feed's endpoint on executors,
    bring each reply onto one line and land it as a new object under its
    feed's folder, and append one row per poll to a poll log. Replies are
    persisted so landing and logging see the same fetch. Returns the log."""
    payloads = fetch_payloads(feeds.where(F.col("active")).select("feed", "url"), timeout)
    fetched = payloads.withColumn("fetched_at", F.current_timestamp()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        land_payloads(fetched, landing_root)
        fetched.select(
            "feed", "url", "fetched_at", "status", "error", F.length("body").alias("body_length")
        ).write.mode("append").parquet(poll_log_path)
    finally:
        fetched.unpersist()
    return spark.read.parquet(poll_log_path)


def convert_landing_folders(
    spark: SparkSession,
    landing_root: str,
    archive_path: str,
    run_ts: datetime,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """The hourly job over landed JSON objects: read ``<root>/feed=bitfinex``
    and ``<root>/feed=poloniex`` with Spark's JSON reader under each feed's
    record schema (``mode`` is the reader's parse mode), convert, and archive
    the run's snapshot. Returns the snapshot."""
    bitfinex = read_landed(spark, landing_root, "bitfinex", mode)
    poloniex = read_landed(spark, landing_root, "poloniex", mode)
    return hourly_conversion(spark, bitfinex, poloniex, archive_path, run_ts)
