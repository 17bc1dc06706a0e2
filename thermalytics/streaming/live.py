"""The live jobs over the sample topic.

All of them decode broker records with :func:`thermalytics.operators.messages.
decode_messages` and reuse the batch operators.  Every output query has its
own durable checkpoint, so a restart neither loses nor repeats input.  Sinks
that receive updates (``outputMode("update")``) upsert each micro-batch into a
table keyed by the aggregation key, so the table holds one current row per key
and a replayed batch replaces its own rows.  Append-only outputs use the file sink,
whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalytics.catalog import HISTORY_READINGS
from thermalytics.operators import alerts, windows
from thermalytics.operators import messages as M

WATERMARK = "1 minute"
WINDOW_KEY = ("device_id", "window_start")
LATEST_KEY = ("device_id", "field")
HISTORY_COLUMNS = ["partition", "offset", "device_id", "ts", "date", *HISTORY_READINGS,
                   *alerts.ALERT_COLUMNS]


def _finish(writer, once: bool):
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def flagged_history(messages: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Decoded, flagged samples in the history table's shape, with ``extra`` readings."""
    decoded = M.decoded_samples(messages)
    flagged = alerts.flag_anomalies(decoded).withColumn("date", F.to_date("ts"))
    return flagged.select(*HISTORY_COLUMNS, *extra)


def append_history(messages: DataFrame, path: str, checkpoint: str, once: bool = True, extra: Sequence[str] = ()):
    """Append every decoded, flagged sample, late ones included, to a Parquet
    history partitioned by date."""
    writer = (flagged_history(messages, extra).writeStream.format("parquet").outputMode("append")
              .partitionBy("date").option("path", path).option("checkpointLocation", checkpoint))
    return _finish(writer, once)


def _keyed_sink(path: str, key: Sequence[str], time_col: str | None,
                partitions: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that upserts each micro-batch's changed rows
    into a table keyed by ``key``; a later batch replaces a key's row and a
    replayed batch replaces its own rows."""
    from thermalytics.sinks.point_store import upsert_table

    def write(df: DataFrame, batch_id: int) -> None:
        upsert_table(df.sparkSession, df.withColumn("_batch", F.lit(batch_id)), path, key,
                     "_batch", time_col=time_col, partitions=partitions)
    return write


def read_keyed(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """Current rows of a keyed update sink: those of each key's last batch."""
    from thermalytics.sinks.point_store import read_store

    return read_store(spark, path, key, "_batch").drop("_batch", "date")


def keep_windows(messages: DataFrame, path: str, checkpoint: str, every: str = "30 seconds",
                 delay: str = WATERMARK, once: bool = True):
    """Per-device windowed metrics; each micro-batch emits the windows it changed.

    Rows arriving after the watermark passed their window are dropped from the
    windows (they still reach the history).
    """
    decoded = M.decoded_samples(messages).withWatermark("ts", delay)
    metrics = windows.windowed_metrics(alerts.flag_anomalies(decoded), every)
    sink = _keyed_sink(path, WINDOW_KEY, "window_start", ["date"])
    writer = (metrics.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _finish(writer, once)


def emit_updates(stream: DataFrame, checkpoint: str, sink: str | Callable = "console",
                 once: bool = False):
    """Emit the rows an aggregating stream changed in each micro-batch, to the
    console, to an in-memory table named ``sink`` or to a batch function."""
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    elif sink == "console":
        writer = writer.format("console").option("truncate", False)
    else:
        writer = writer.format("memory").queryName(sink)
    return _finish(writer, once)


def repair_windows(spark: SparkSession, history: DataFrame, path: str, work: str, every: str = "30 seconds") -> DataFrame:
    """Correct the windows stored at ``path`` that lack messages of ``history``, and return those changed.

    The stream drops messages that come too late for their window, but the history has
    them.  A window is written anew where its number of messages differs or it is
    missing; all others stay as they are, so a second repair changes nothing.  The new
    rows are kept in the new folder ``work``, with ``added`` for missing windows.
    """
    whole = windows.windowed_metrics(history, every)
    stored = read_keyed(spark, path, WINDOW_KEY).select(
        F.col("device_id").alias("of_device"), F.col("window_start").alias("start"), F.col("record_count").alias("counted"))
    same = F.col("device_id").eqNullSafe(F.col("of_device")) & (F.col("window_start") == F.col("start"))
    lacking = whole.join(stored, same, "left").where("counted is null or counted <> record_count")
    lacking.select(*whole.columns, F.col("counted").isNull().alias("added")).write.parquet(work)
    changed = spark.read.parquet(work)
    batch = spark.read.parquet(path).agg(F.max("_batch")).first()[0]
    _keyed_sink(path, WINDOW_KEY, "window_start", ["date"])(changed.drop("added"), batch + 1)
    return changed


def run_live_job(messages: DataFrame, out: str, once: bool = True, extra: Sequence[str] = ()) -> list:
    """Decode and flag one stream, fanned out to the history and the windows,
    each with its own checkpoint under ``out``."""
    return [
        append_history(messages, f"{out}/history", f"{out}/_checkpoints/history", once, extra),
        keep_windows(messages, f"{out}/windows", f"{out}/_checkpoints/windows", once=once),
    ]


def critical_stream(messages: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Append every decoded sample whose GPU temperature exceeds 90 or board
    power exceeds 350."""
    decoded = M.decoded_samples(messages)
    hits = alerts.critical_alerts(decoded).filter("critical_alert").select(
        "partition", "offset", "device_id", "ts", "gpu_temperature", "board_power_draw")
    writer = (hits.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    return _finish(writer, once)


LATEST_FIELDS = {"gpu_temperature": "gpu_temperature", "cpu_temperature": "cpu_temperature",
                 "gpu_load": "gpu_load", "board_power_draw": "board_power_draw"}


def latest_values_stream(messages: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Latest non-null reading per device and field, kept in streaming state.

    The state holds one row per device and field; ties on time go to the
    higher partition, then offset.
    """
    decoded = M.decoded_samples(messages)
    long = M.readings_by_field(decoded, LATEST_FIELDS, ["device_id", "ts", "partition", "offset"])
    latest = long.groupBy("device_id", "field").agg(
        F.max_by(F.struct("ts", "value"), F.struct("ts", "partition", "offset")).alias("_l"))
    out = latest.select("device_id", "field", "_l.ts", "_l.value")
    sink = _keyed_sink(path, LATEST_KEY, None, ["field"])
    writer = (out.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _finish(writer, once)


def sustained_stream(messages: DataFrame, path: str, checkpoint: str, above: float = 85.0,
                     delay: str = WATERMARK, once: bool = True):
    """Append one alert per run of three consecutive 30-second evaluations
    with the last GPU temperature above ``above``.

    Two chained window aggregations in append mode: the last value per
    window, then a sliding group of four evaluations; each is emitted once,
    when the watermark has passed it.
    """
    decoded = M.decoded_samples(messages).withWatermark("ts", delay)
    last = windows.window_last_values(decoded, order=("ts", "partition", "offset"))
    alerts_ = windows.sustained_runs(last, above)
    writer = (alerts_.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    return _finish(writer, once)


def curated_point_batch(messages: DataFrame, curated: dict[str, str]) -> DataFrame:
    """Decoded messages as curated points, ordered for upserts by arrival
    (broker time, partition, offset)."""
    decoded = M.decoded_samples(messages)
    order = F.struct("broker_timestamp", "partition", "offset").alias("arrival")
    pts = M.readings_by_field(decoded.withColumn("arrival", order), curated,
                              ["device_id", "ts", "arrival"])
    return pts.select(F.lit("gpu_metrics").alias("measurement"), "device_id", "field", "ts",
                      "value", "arrival")


def points_stream(spark: SparkSession, messages: DataFrame, store: str, checkpoint: str,
                  curated: dict[str, str], once: bool = True):
    """Continuously load curated points into the point store.

    ``curated`` maps reading columns to curated field names.  Within the store
    a point's value comes from the message with the latest broker time, then
    highest partition and offset, so replays and reordering do not matter.
    Undecodable messages are skipped and the stream goes on.
    """
    from thermalytics.sinks.point_store import upsert_points

    def load(df: DataFrame, batch_id: int) -> None:
        upsert_points(spark, curated_point_batch(df, curated), store, order="arrival")

    writer = messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _finish(writer, once)


def kept_points_stream(spark: SparkSession, messages: DataFrame, store, checkpoint: str, curated: dict[str, str],
                       every: int = 20, once: bool = True):
    """Load curated points as :func:`points_stream` does, but into a :class:`thermalytics.sinks.live_store.LiveStore`
    that gets its upkeep after ``every`` micro-batches."""
    def load(df: DataFrame, batch_id: int) -> None:
        store.load(curated_point_batch(df, curated), checkpoint, batch_id)
        if (batch_id + 1) % every == 0:
            store.upkeep()

    writer = messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _finish(writer, once)
