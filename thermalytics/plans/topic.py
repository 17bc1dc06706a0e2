"""Jobs over the sample topic (``sensor_messages``: broker records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.catalog import READING_COLUMNS, generic_name
from thermalytics.operators import logparse as L
from thermalytics.operators import messages as M
from thermalytics.operators.shaping import merge_sources as merge
from thermalytics.session import run_folder, table_path, use_utc
from thermalytics.sources.samples import read_samples

SAMPLE_COLUMNS = ["device_id", "session_id", "seq", "ts", *READING_COLUMNS]


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, "sensor_messages"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record decoded, with a status instead of dropping bad ones."""
    d = M.decode_messages(_messages(spark, root))
    return d.select("partition", "offset", "broker_timestamp", "device_id", "status", "ts",
                    *READING_COLUMNS)


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """History, log and topic samples stacked by column name."""
    use_utc(spark)
    history = read_samples(spark, root).withColumn("source", F.lit("history"))
    logs = L.log_samples(spark.read.parquet(table_path(root, "log_lines"))).withColumn(
        "source", F.lit("log"))
    topic = (M.decoded_samples(_messages(spark, root))
             .select("device_id", F.col("offset").alias("seq"), "ts", *READING_COLUMNS)
             .withColumn("source", F.lit("topic")))
    return merge(history, logs, topic).select("source", *SAMPLE_COLUMNS)


def publish_samples(spark: SparkSession, root: str) -> DataFrame:
    """History samples published as topic messages (to a folder-backed topic
    here; pass brokers to :func:`thermalytics.sinks.topic.publish` for a broker),
    read back from the topic."""
    from thermalytics.sinks.topic import publish

    use_utc(spark)
    msgs = M.sample_messages(read_samples(spark, root))
    topic = run_folder(spark, "sample-topic")
    publish(msgs, path=topic, extra=["seq"])
    back = spark.read.parquet(topic)
    return back.select(F.col("key").cast("string").alias("msg_key"), "seq",
                       F.col("value").cast("string").alias("msg_value"))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device: late topic samples and the worst delay."""
    return M.late_message_report(M.decoded_samples(_messages(spark, root)))


def _stream(spark: SparkSession, root: str) -> DataFrame:
    from thermalytics.sources.tables import stream_table

    use_utc(spark)
    return stream_table(spark, root, "sensor_messages")


def stream_history_append(spark: SparkSession, root: str) -> DataFrame:
    """History branch of the live job, run over the stored topic records."""
    from thermalytics.streaming.live import HISTORY_COLUMNS, append_history

    out = run_folder(spark, "live-history")
    append_history(_stream(spark, root), f"{out}/history", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/history").select(*HISTORY_COLUMNS)


def live_history_reports_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the topic's samples to the live history, compute the nightly reports from it, return the daily one.

    The five report tables go to ``out``, or to a new shared folder.
    """
    from thermalytics.sinks.reports import write_reports
    from thermalytics.sources.samples import read_live_history
    from thermalytics.streaming.live import append_history

    live = run_folder(spark, "live-history")
    append_history(_stream(spark, root), f"{live}/history", f"{live}/_checkpoint")
    out = out or run_folder(spark, "live-reports")
    write_reports(read_live_history(spark, f"{live}/history"), out)
    return spark.read.parquet(f"{out}/daily_statistics")


def live_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """The live job over the stored topic records; returns the window metrics."""
    from thermalytics.operators.windows import WINDOW_METRIC_COLUMNS
    from thermalytics.streaming.live import WINDOW_KEY, read_keyed, run_live_job

    out = run_folder(spark, "live-job")
    run_live_job(_stream(spark, root), out)
    current = read_keyed(spark, f"{out}/windows", WINDOW_KEY)
    return current.select("device_id", *WINDOW_METRIC_COLUMNS)


def stream_critical_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every critical topic sample, emitted by a stream."""
    from thermalytics.streaming.live import critical_stream

    out = run_folder(spark, "critical-alerts")
    critical_stream(_stream(spark, root), f"{out}/alerts", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/alerts")


def stream_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Latest temperature, load and power per device, kept by a stream."""
    from thermalytics.streaming.live import LATEST_KEY, latest_values_stream, read_keyed

    out = run_folder(spark, "latest-values")
    latest_values_stream(_stream(spark, root), f"{out}/latest", f"{out}/_checkpoint")
    return read_keyed(spark, f"{out}/latest", LATEST_KEY).select(
        "device_id", "field", "ts", "value")


def stream_sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Sustained temperature alerts emitted by a stream."""
    from thermalytics.streaming.live import sustained_stream

    out = run_folder(spark, "sustained-alerts")
    sustained_stream(_stream(spark, root), f"{out}/alerts", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/alerts").select("device_id", "run_start", "fired_at")


def _curated_names(spark: SparkSession, root: str) -> dict[str, str]:
    """The live loader's field name of each reading that it stores."""
    catalog = spark.read.parquet(table_path(root, "sensor_catalog")).filter(
        F.col("curated_name").isNotNull()).select("header_name", "curated_name")
    # The catalog has one row per sensor (32), so it is read on the driver.
    return {generic_name(r["header_name"]): r["curated_name"] for r in catalog.collect()}


def stream_points_loader(spark: SparkSession, root: str) -> DataFrame:
    """Curated points loaded continuously from the topic into a point store."""
    from thermalytics.sinks.point_store import read_store
    from thermalytics.streaming.live import points_stream

    out = run_folder(spark, "topic-points")
    points_stream(spark, _stream(spark, root), f"{out}/store", f"{out}/_checkpoint", _curated_names(spark, root))
    return read_store(spark, f"{out}/store", order="arrival").select(
        "measurement", "device_id", "field", "ts", "value")


def live_store_upkeep_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the topic's points into a store that drops replaced writes meanwhile; one row per stored series."""
    from thermalytics.sinks.live_store import LiveStore
    from thermalytics.streaming.live import kept_points_stream

    out = run_folder(spark, "kept-points")
    store = LiveStore(spark, f"{out}/store")
    kept_points_stream(spark, _stream(spark, root), store, f"{out}/_checkpoint", _curated_names(spark, root), every=1)
    store.upkeep()
    return store.stored().groupBy("device_id", "field").agg(
        F.count(F.lit(1)).alias("stored_points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"), F.avg("value").alias("mean_value"))


def stream_temperature_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Sudden rises of GPU and CPU temperature between a device's neighbouring messages, found live."""
    from thermalytics.streaming.spikes import spike_stream, spikes_so_far

    out = run_folder(spark, "live-spikes")
    spike_stream(_stream(spark, root), out, f"{out}/_checkpoint")
    return spikes_so_far(spark, out)


def window_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The live job's windows after messages that came too late for it were added from the history."""
    from thermalytics.operators.windows import WINDOW_METRIC_COLUMNS
    from thermalytics.streaming.live import WINDOW_KEY, read_keyed, repair_windows, run_live_job

    out = run_folder(spark, "live-job")
    run_live_job(_stream(spark, root), out, extra=["hot_spot"])
    changed = repair_windows(spark, spark.read.parquet(f"{out}/history"), f"{out}/windows", f"{out}/repair").select(
        F.col("device_id").alias("of_device"), F.col("window_start").alias("start"))
    current = read_keyed(spark, f"{out}/windows", WINDOW_KEY).select("device_id", *WINDOW_METRIC_COLUMNS)
    same = F.col("device_id").eqNullSafe(F.col("of_device")) & (F.col("window_start") == F.col("start"))
    return current.join(changed, same, "left").select(*current.columns, F.col("start").isNotNull().alias("repaired"))


def delivery_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per device whether every message of the topic has arrived in the live history and the point store."""
    from thermalytics.sinks.point_store import read_store
    from thermalytics.streaming.live import append_history, points_stream

    out, names = run_folder(spark, "delivery"), _curated_names(spark, root)
    append_history(_stream(spark, root), f"{out}/history", f"{out}/_checkpoints/history")
    points_stream(spark, _stream(spark, root), f"{out}/points", f"{out}/_checkpoints/points", names)
    return M.delivery_check(_messages(spark, root), names, spark.read.parquet(f"{out}/history"),
                            read_store(spark, f"{out}/points", order="arrival"))
