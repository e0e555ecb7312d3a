"""Job entry points. Each takes a session and the folder holding the input
tables (``<name>.parquet``), runs one job over the whole tables and returns
its result as a DataFrame. Jobs that write (archives, quarantine tables,
databases, stream checkpoints) write under a fresh folder inside the
cluster's shared checkpoint folder unless the caller names a location.

Tables read: ``raw_payloads`` (fetched responses), ``bitfinex_trades`` and
``poloniex_trades`` (the landing areas read under each feed's record schema,
with ``object_name`` and ``landed_at``), ``trade_snapshots`` (the per-run
Parquet archive) and ``feeds`` (configured endpoints).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions import numeric as numeric_fn
from tradeflow.functions import time as time_fn
from tradeflow.operators import archive as archive_ops
from tradeflow.operators import landing as landing_ops
from tradeflow.operators import candles, missed, normalize, priced, quality, stats, trade_ids
from tradeflow.operators.ledger import typed_ledger as to_ledger
from tradeflow.plans import batch
from tradeflow.schemas import TRADE_COLUMNS
from tradeflow.session import new_work_path, path_exists, use_utc
from tradeflow.sinks import jdbc, partial_stats, price_sketches, serving
from tradeflow.sources import payloads as payload_src
from tradeflow.sources.http import fetch_payloads as fetch
from tradeflow.sources.polling import poll_stream
from tradeflow.sources.tables import read_table, table_path
from tradeflow.streaming import jobs as streams
from tradeflow.streaming import replay
from tradeflow.streaming.sources import read_landing

# Default run clock of the hourly jobs; callers pass their own.
DEFAULT_RUN_TS = datetime(2024, 1, 1, 12, 34, 56)
# Default reporting period of period_statistics: the archive's month.
DEFAULT_PERIOD = (datetime(2023, 12, 1), datetime(2024, 1, 1))


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, tables_dir, "bitfinex_trades"), _t(spark, tables_dir, "poloniex_trades")


def _converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.convert_feeds(*_landing(spark, tables_dir))


def _db_url(spark: SparkSession, name: str) -> str:
    # A private in-memory database lives in one JVM: fine for a local
    # session, wrong on a cluster where executors would each open their own.
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("pass url= with a database every executor can reach")
    return jdbc.embedded_url(f"{name}_{new_work_path(spark, name).rsplit('/', 1)[-1]}")


# --- sources ---------------------------------------------------------------

def scan_bitfinex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitfinex response bodies read under the feed's record schema; bad
    input becomes NULL-filled rows."""
    return payload_src.scan_bitfinex(_t(spark, tables_dir, "raw_payloads"))


def scan_bitfinex_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitfinex bodies read in drop-malformed mode."""
    return payload_src.scan_bitfinex(_t(spark, tables_dir, "raw_payloads"), strict=True)


def scan_poloniex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poloniex bodies, one-line or pretty-printed, under the all-text schema."""
    return payload_src.scan_poloniex(_t(spark, tables_dir, "raw_payloads"))


def compact_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body on one line, with the record count of valid arrays."""
    return quality.compact_payloads(_t(spark, tables_dir, "raw_payloads"))


def land_payloads(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land fetched bodies as one-line objects under a folder per feed
    (append only) and return every line under the landing root: with the
    default fresh root, exactly the lines this run landed."""
    root = landing_root or new_work_path(spark, "landing")
    payload_src.land_payloads(_t(spark, tables_dir, "raw_payloads"), root)
    return payload_src.read_landed_lines(spark, root)


def fetch_payloads(spark: SparkSession, tables_dir: str, timeout: float = 10.0) -> DataFrame:
    """GET every configured feed's endpoint on executors; each request
    becomes a row with status, body and error."""
    return fetch(_t(spark, tables_dir, "feeds"), timeout)


def minute_ingestion(spark: SparkSession, tables_dir: str, landing_root: str | None = None,
                     timeout: float = 10.0) -> DataFrame:
    """Poll every active feed, compact and land each reply; returns the
    poll log."""
    root = landing_root or new_work_path(spark, "landing")
    return batch.minute_ingestion(spark, _t(spark, tables_dir, "feeds"), root, f"{root}/_polls", timeout)


# --- mapping and deduplication ---------------------------------------------

def normalize_bitfinex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitfinex landing records as distinct five-column trades."""
    return normalize.distinct_trades(normalize.bitfinex_trades(_t(spark, tables_dir, "bitfinex_trades")))


def normalize_poloniex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poloniex landing records, tagged, as distinct five-column trades."""
    return normalize.distinct_trades(normalize.poloniex_trades(_t(spark, tables_dir, "poloniex_trades")))


def tag_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Poloniex record with its exchange tag."""
    return normalize.tag_exchange(_t(spark, tables_dir, "poloniex_trades"))


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' distinct trades, unioned without a further distinct."""
    return _converted(spark, tables_dir)


def distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's distinct trade rows across all runs."""
    return normalize.distinct_trades(_t(spark, tables_dir, "trade_snapshots"))


def epoch_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitfinex epoch seconds with their UTC date text."""
    b = _t(spark, tables_dir, "bitfinex_trades")
    return b.select("timestamp", time_fn.epoch_to_date("timestamp").alias("date"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived price and amount text with their exact decimal values."""
    a = _t(spark, tables_dir, "trade_snapshots")
    return a.select("price", "amount", numeric_fn.coerce_numeric("price").alias("price_num"),
                    numeric_fn.coerce_numeric("amount").alias("amount_num"))


def typed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived trade rows as typed ledger rows."""
    return to_ledger(_t(spark, tables_dir, "trade_snapshots"))


def payload_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly conversion run directly on fetched response bodies."""
    p = _t(spark, tables_dir, "raw_payloads")
    return normalize.convert_feeds(payload_src.scan_bitfinex(p), payload_src.scan_poloniex(p))


def trade_id_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed trades deduplicated by the exchange's trade id."""
    return trade_ids.trade_id_distinct(*_landing(spark, tables_dir))


def id_collapse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and volume by trade id versus by id-less distinct rows."""
    b, p = _landing(spark, tables_dir)
    return trade_ids.id_collapse_report(
        trade_ids.trade_id_distinct(b, p), normalize.convert_feeds_tagged(b, p)
    )


# --- batch jobs --------------------------------------------------------------

def hourly_conversion(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                      archive_path: str | None = None) -> DataFrame:
    """The hourly job: convert both landing areas and archive the run's
    snapshot; returns the snapshot."""
    b, p = _landing(spark, tables_dir)
    return batch.hourly_conversion(spark, b, p, archive_path or new_work_path(spark, "archive"), run_ts)


def convert_and_publish(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                        archive_path: str | None = None, url: str | None = None,
                        table: str = "statistic", properties: dict[str, str] | None = None) -> DataFrame:
    """Convert, archive, compute statistics from the snapshot and append
    them to the serving table (a private in-memory database by default)."""
    b, p = _landing(spark, tables_dir)
    return batch.convert_and_publish(
        spark, b, p, archive_path or new_work_path(spark, "archive"), run_ts,
        url or _db_url(spark, "serving"), table, properties=properties,
    )


def landed_conversion(spark: SparkSession, landing_root: str, run_ts: datetime = DEFAULT_RUN_TS,
                      archive_path: str | None = None) -> DataFrame:
    """The hourly job over the JSON objects that ``minute_ingestion`` lands:
    ``landing_root`` holds a folder ``feed=<name>`` for each feed. Archives the
    run's snapshot and returns it."""
    use_utc(spark)
    return batch.convert_landing_folders(spark, landing_root, archive_path or new_work_path(spark, "archive"), run_ts)


def landed_json_runs(spark: SparkSession, tables_dir: str, landing_root: str | None = None, archive_path: str | None = None,
                     url: str | None = None, table: str = "statistic", properties: dict[str, str] | None = None,
                     run_ts: datetime | None = None, remove_landed: bool = False) -> DataFrame:
    """Land every fetched body as a JSON object, convert the objects run after
    run (or only those of ``run_ts``) and append each run's statistics to the
    serving table, which is returned. ``remove_landed`` removes the objects
    afterwards."""
    return batch.landed_json_runs(
        spark, _t(spark, tables_dir, "raw_payloads"), landing_root or new_work_path(spark, "landing"),
        archive_path or new_work_path(spark, "archive"), url or _db_url(spark, "serving"), table, properties, run_ts, remove_landed,
    )


def batch_pipeline(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                   archive_path: str | None = None, url: str | None = None,
                   table: str = "statistic", properties: dict[str, str] | None = None) -> DataFrame:
    """The whole batch chain in one call: convert both landing areas,
    archive the run's snapshot, compute statistics from that snapshot and
    publish them. The same job as ``convert_and_publish``."""
    return convert_and_publish(spark, tables_dir, run_ts, archive_path, url, table, properties)


def run_hour_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour label each archived run's statistics carry: the run's clock
    (its ``yyyyMMddTHHmmss`` id) cut to the hour, one row per run."""
    runs = _t(spark, tables_dir, "trade_snapshots").select("run_id").distinct()
    return runs.select("run_id", time_fn.run_id_hour("run_id").alias("date"))


def jdbc_statistics(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                    mode: str = "append", url: str | None = None, table: str = "statistic",
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A run's statistics written to their own database table."""
    return batch.publish_statistics(spark, _converted(spark, tables_dir), run_ts,
                                    url or _db_url(spark, "serving"), table, mode, properties)


def ledger_load(spark: SparkSession, tables_dir: str, url: str | None = None,
                table: str = "ledger", properties: dict[str, str] | None = None) -> DataFrame:
    """Converted trades appended to the typed ledger table."""
    return batch.ledger_load(spark, _converted(spark, tables_dir), url or _db_url(spark, "ledger"),
                             new_work_path(spark, "ledger_rows"), table, properties)


def hourly_runs_backfill(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Replay the hourly conversion over history, one snapshot per run."""
    b, p = _landing(spark, tables_dir)
    return batch.hourly_runs_backfill(spark, b, p, archive_path or new_work_path(spark, "archive"))


def parquet_snapshot(spark: SparkSession, tables_dir: str, archive_path: str,
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Archive the run's converted trades into the archive at
    ``archive_path``, replacing only that run; returns the archive."""
    b, p = _landing(spark, tables_dir)
    return batch.snapshot_run(spark, b, p, archive_path, run_ts)


def purge_consumed_objects(spark: SparkSession, tables_dir: str,
                           run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Objects a run listed at ``run_ts`` has read: the only objects that
    may be removed once its snapshot has committed."""
    return landing_ops.consumed_objects(*_landing(spark, tables_dir), run_ts)


def numeric_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Converted trades split into numeric rows and quarantined rows."""
    b, p = _landing(spark, tables_dir)
    out = output_path or new_work_path(spark, "quarantine")
    return batch.numeric_quarantine(spark, normalize.convert_feeds_tagged(b, p),
                                    f"{out}/trades", f"{out}/quarantine")


def archive_compaction(spark: SparkSession, tables_dir: str, compacted_path: str | None = None) -> DataFrame:
    """The archive rewritten as one deduplicated partition per trade day."""
    return batch.archive_compaction(spark, _t(spark, tables_dir, "trade_snapshots"),
                                    compacted_path or new_work_path(spark, "archive_by_day"))


def scan_malformed_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Bodies that are not JSON set aside; the rest scanned as usual."""
    out = output_path or new_work_path(spark, "payload_quarantine")
    return batch.quarantine_malformed(spark, _t(spark, tables_dir, "raw_payloads"),
                                      f"{out}/quarantine", f"{out}/records")


def hourly_stats_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Hourly statistics from the archive, then both landing areas merged
    in: touched hours are recomputed in place, new hours inserted."""
    path = table_path or new_work_path(spark, "hourly_stats")
    archive = _t(spark, tables_dir, "trade_snapshots")
    b, p = _landing(spark, tables_dir)
    landed = normalize.union_feeds(normalize.bitfinex_trades(b), normalize.poloniex_trades(p))
    serving.create_serving_table(archive, path)
    serving.merge_trades(landed, path)
    return serving.read_serving_table(spark, path)


def archive_new_trades(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Archive each hourly run's trade rows that neither the earlier archive nor a
    run before it holds; returns the rows archived so far at ``archive_path``."""
    b, p = _landing(spark, tables_dir)
    return batch.archive_new_trades(spark, _t(spark, tables_dir, "trade_snapshots"), b, p, archive_path or new_work_path(spark, "archive"))


def hourly_stats_incremental(spark: SparkSession, tables_dir: str, archive_path: str | None = None, table_path: str | None = None) -> DataFrame:
    """The statistics of ``hourly_stats_merge``, kept as sums and counts: the
    earlier archive is summed up once, then only each run's new trades."""
    path = table_path or new_work_path(spark, "hourly_sums")
    if not path_exists(spark, f"{path}/run_id=earlier"):
        earlier = normalize.distinct_trades(_t(spark, tables_dir, "trade_snapshots"))
        partial_stats.add_runs(earlier.withColumn("run_id", F.lit("earlier")), path)
    landed_from = F.min(F.date_format(batch.run_hour(), time_fn.RUN_ID_FORMAT))
    first = min(filter(None, (t.agg(landed_from).first()[0] for t in _landing(spark, tables_dir))), default="")
    partial_stats.add_runs(archive_new_trades(spark, tables_dir, archive_path).where(F.col("run_id") >= first), path)
    return partial_stats.read_statistics(spark, path)


# --- statistics --------------------------------------------------------------

def trade_statistics(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Statistics per exchange and side over the archive rows as given."""
    return stats.trade_statistics(_t(spark, tables_dir, "trade_snapshots"), run_ts)


def payload_statistics(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Statistics per exchange and side straight from response bodies."""
    return stats.trade_statistics(payload_conversion(spark, tables_dir), run_ts)


def hourly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per trade hour over both landing areas."""
    return stats.hourly_statistics(_converted(spark, tables_dir))


def archive_hourly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics recomputed from the whole archive."""
    return stats.archive_statistics(_t(spark, tables_dir, "trade_snapshots"), "hour")


def daily_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics from the whole archive, each trade counted once."""
    return stats.archive_statistics(_t(spark, tables_dir, "trade_snapshots"), "day")


def period_statistics(spark: SparkSession, tables_dir: str, start: datetime = DEFAULT_PERIOD[0],
                      end: datetime = DEFAULT_PERIOD[1]) -> DataFrame:
    """Statistics over archived trades with ``start <= time < end``."""
    return stats.period_statistics(_t(spark, tables_dir, "trade_snapshots"), start, end)


def restate_run_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics each archived run should have published."""
    return stats.restate_run_statistics(_t(spark, tables_dir, "trade_snapshots"))


def exchange_spread_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean price per exchange and their difference."""
    return stats.exchange_spread_hourly(_converted(spark, tables_dir))


def hourly_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest price per trade hour, exchange and side."""
    return stats.hourly_price_range(_converted(spark, tables_dir))


def approx_distinct_trades_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trade rows per exchange and trade hour."""
    b, p = _landing(spark, tables_dir)
    return stats.approx_distinct_trades_hourly(
        normalize.union_feeds(normalize.bitfinex_trades(b), normalize.poloniex_trades(p))
    )


def hourly_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per trade hour and exchange over both
    landing areas (distinct per feed, then unioned)."""
    return stats.hourly_vwap(_converted(spark, tables_dir))


def side_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy and sell volume and their imbalance per trade hour and exchange."""
    return stats.side_volume_hourly(_converted(spark, tables_dir))


def minute_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close, volume and trade count per feed and minute."""
    return candles.minute_candles(*_landing(spark, tables_dir))


def other_exchange_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade beside the price that the other exchange last paid then."""
    return priced.other_exchange_price(*_landing(spark, tables_dir))


def hourly_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price of each feed for every hour; hours without trades carry the
    last one forward."""
    return priced.hourly_price_series(*_landing(spark, tables_dir))


def trading_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts in which a feed trades without a pause of more than a minute."""
    return priced.trading_bursts(*_landing(spark, tables_dir))


def daily_price_quantiles(spark: SparkSession, tables_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Median and outer percentiles of archived prices per exchange, for each day
    and over all days, from sketches stored at ``sketches_path``."""
    path = sketches_path or new_work_path(spark, "price_sketches")
    price_sketches.write_sketches(_t(spark, tables_dir, "trade_snapshots"), path)
    return price_sketches.read_quantiles(spark, path)


# --- archive reports ---------------------------------------------------------

def run_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, date range and exchanges of every archived run."""
    return archive_ops.run_inventory(_t(spark, tables_dir, "trade_snapshots"))


def cross_run_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade rows archived by more than one run."""
    return archive_ops.cross_run_duplicates(_t(spark, tables_dir, "trade_snapshots"))


def rerun_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose conversion ran more than once."""
    return archive_ops.rerun_detection(_t(spark, tables_dir, "trade_snapshots"))


# --- landing and payload reports --------------------------------------------

def duplicate_object_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects whose records were stored more than once."""
    b, p = _landing(spark, tables_dir)
    return landing_ops.duplicate_objects(b, "bitfinex").unionByName(landing_ops.duplicate_objects(p, "poloniex"))


def replay_overlap_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed versus distinct trade rows per feed and landing hour."""
    return landing_ops.replay_overlap_by_hour(
        normalize.mapped_landing(*_landing(spark, tables_dir), "landed_at")
    )


def poll_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than two minutes between consecutive landed polls."""
    return landing_ops.poll_gaps(landing_ops.landing_poll_times(*_landing(spark, tables_dir)))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed more than ten minutes after the trade, per trade hour."""
    return landing_ops.late_arrival_report(*_landing(spark, tables_dir))


def missed_trades_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive responses of a feed that share no trade, so that trades
    between them may be lost."""
    return missed.missed_trades(_t(spark, tables_dir, "raw_payloads"))


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched response classified by kind, layout and record count."""
    return quality.payload_validation(_t(spark, tables_dir, "raw_payloads"))


def schema_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unknown and wrongly typed fields per feed."""
    return quality.schema_conformance(_t(spark, tables_dir, "raw_payloads"))


def feed_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls, successes, failures, bad bodies and records per feed and hour."""
    return quality.feed_health_hourly(_t(spark, tables_dir, "raw_payloads"))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and fetch hour: polls, usable replies and minutes since the
    latest usable reply at the hour's end."""
    return quality.feed_freshness(_t(spark, tables_dir, "raw_payloads"))


# --- streaming ---------------------------------------------------------------

def _as_stream(tables_dir: str, name: str) -> str:
    # A pattern, since a stream takes no single file; a folder of files fits it too.
    return f"{table_path(tables_dir, name)}*"


def _landing_sources(tables_dir: str) -> dict[str, tuple[str, str | None]]:
    return {feed: (_as_stream(tables_dir, f"{feed}_trades"), None) for feed in ("bitfinex", "poloniex")}


def ingest_once(spark: SparkSession, tables_dir: str, work_path: str | None = None,
                max_files_per_trigger: int | None = None, clean_source: str | None = None) -> DataFrame:
    """Stream both landing areas once into per-batch snapshots; returns the
    archive's distinct (feed, trade row) pairs. Re-running on the same
    ``work_path`` resumes from its checkpoint and adds nothing.
    ``max_files_per_trigger`` bounds a micro-batch; ``clean_source``
    (``archive`` or ``delete``) lets Spark clean up files of committed
    batches, and is off unless asked for."""
    use_utc(spark)
    work = work_path or new_work_path(spark, "ingest")
    streams.ingest_once(spark, _landing_sources(tables_dir), f"{work}/archive", f"{work}/checkpoint",
                        max_files_per_trigger=max_files_per_trigger, clean_source=clean_source,
                        consumed_path=f"{work}/consumed")
    archived = spark.read.parquet(f"{work}/archive")
    return archived.select("feed", *TRADE_COLUMNS).distinct()


def _replay_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.mapped_landing(*_landing(spark, tables_dir), "object_name", "landed_at", event_time=True)


def stream_distinct_trades(spark: SparkSession, tables_dir: str, work_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate the landing streams, leaving out rows more than 10 minutes
    late for their feed; returns all rows emitted so far. Running again on the
    same ``work_path`` goes on from its checkpoint and repeats no row."""
    use_utc(spark)
    work = work_path or new_work_path(spark, "stream_distinct")
    streams.stream_distinct_trades(spark, _landing_sources(tables_dir), f"{work}/out", f"{work}/checkpoint",
                                   max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(f"{work}/out").select(*replay.KEY_COLUMNS)


def stream_landed_objects(spark: SparkSession, landing_root: str, work_path: str | None = None,
                          max_files_per_trigger: int | None = None, differences_path: str | None = None) -> DataFrame:
    """``stream_distinct_trades`` over ``bitfinex`` and ``poloniex`` folders below
    ``landing_root`` that hold a Parquet file for each landed object. Returns all
    rows emitted so far. With ``differences_path``, rows in which they differ from
    a batch replay of the same objects are written there: none, if all is well."""
    use_utc(spark)
    work = work_path or new_work_path(spark, "stream_objects")
    folders = {feed: f"{landing_root.rstrip('/')}/{feed}" for feed in ("bitfinex", "poloniex")}
    streams.stream_distinct_trades(spark, {feed: (path, None) for feed, path in folders.items()}, f"{work}/out", f"{work}/checkpoint",
                                   max_files_per_trigger=max_files_per_trigger)
    emitted = spark.read.parquet(f"{work}/out").select(*replay.KEY_COLUMNS)
    if differences_path:
        objects = (read_landing(spark, feed, path) for feed, path in folders.items())
        landed = normalize.mapped_landing(*objects, "object_name", "landed_at", event_time=True)
        replay.differing_rows(emitted, landed).write.mode("overwrite").parquet(differences_path)
    return emitted


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the streaming deduplication drops as late, per feed and hour."""
    return replay.replay_late_rows(_replay_input(spark, tables_dir))


def stream_hourly_statistics(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Closed hourly windows of statistics from the deduplicated landing
    streams; returns what the stream appended."""
    use_utc(spark)
    work = work_path or new_work_path(spark, "stream_hourly")
    streams.stream_hourly_statistics(spark, _landing_sources(tables_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_ledger_append(spark: SparkSession, tables_dir: str, url: str | None = None,
                         table: str = "ledger", work_path: str | None = None) -> DataFrame:
    """Typed ledger rows appended to the database from the landing streams,
    one append per micro-batch; returns the ledger table."""
    use_utc(spark)
    work = work_path or new_work_path(spark, "stream_ledger")
    db = url or _db_url(spark, "ledger")
    streams.stream_ledger_append(spark, _landing_sources(tables_dir), db, table, f"{work}/checkpoint",
                                 staging_path=f"{work}/appended")
    return spark.read.parquet(f"{work}/appended").drop("batch")


def start_polling(spark: SparkSession, feeds: dict[str, str], landing_root: str, checkpoint: str, every_seconds: int = 60) -> StreamingQuery:
    """Poll ``feeds`` (name: address) at every full interval from now on and land
    each reply as its own object below ``landing_root``, where ``live_ledger`` and
    ``landed_conversion`` find them. Returns the running query; started again on
    the same ``checkpoint``, it skips no poll and repeats none."""
    use_utc(spark)
    polls = poll_stream(spark, feeds, every_seconds)
    return streams.land_responses(polls, landing_root, checkpoint, every=f"{every_seconds} seconds")


_RESPONSES = "payload_id long, feed string, url string, object_name string, fetched_at timestamp, status int, body string, error string"


def live_ledger(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "live_ledger",
                work_path: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Take up new poll responses: land each body as its own object, then add the
    trade rows that no earlier response held to the ledger table, which is
    returned without its ids. Running again on the same ``work_path`` and database
    goes on from there and adds nothing twice."""
    use_utc(spark)
    work = work_path or new_work_path(spark, "live_ledger")
    db = url or _db_url(spark, "ledger")
    reader = streams.stream_session(spark).readStream.schema(_RESPONSES).option("recursiveFileLookup", "true")
    responses = reader.parquet(_as_stream(tables_dir, "raw_payloads"))
    streams.land_responses(responses, f"{work}/landing", f"{work}/landing_checkpoint")
    streams.live_ledger(spark, f"{work}/landing", db, table, f"{work}/checkpoint", f"{work}/appended", properties)
    return jdbc.read_ledger(spark, db, table, properties)
