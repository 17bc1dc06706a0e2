"""Temperature rises reported live, each once.

A device's messages arrive out of order by up to a minute, so a message waits until
nothing can come before it any more, and is then compared with the one just before it.
What waits, and the last message of every device, is the state that a micro-batch hands
to the next one.  It is stored for each micro-batch, so a restarted stream goes on where
it stopped and a repeated batch replaces its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalytics.operators.messages import decoded_samples
from thermalytics.session import exists, file_names
from thermalytics.streaming.live import _finish

SPIKES = ("partition int, offset long, device_id string, ts timestamp, gpu_temperature double, prev_gpu_temp double, "
          "gpu_temp_change double, cpu_temperature double, prev_cpu_temp double, cpu_temp_change double")
ROWS = "partition int, offset long, device_id string, ts timestamp, gpu_temperature double, cpu_temperature double"
ORDER = ("ts", "partition", "offset")


def rises(rows: DataFrame, threshold: float) -> DataFrame:
    """Those of ``rows`` that are warmer by more than ``threshold`` than their device's row just before."""
    order = Window.partitionBy("device_id").orderBy(*ORDER)
    before = {f"prev_{c}_temp": F.lag(f"{c}_temperature").over(order) for c in ("gpu", "cpu")}
    change = {f"{c}_temp_change": F.col(f"{c}_temperature") - F.col(f"prev_{c}_temp") for c in ("gpu", "cpu")}
    risen = F.greatest(*change) > threshold  # greatest() passes over nulls
    return rows.withColumns(before).withColumns(change).where(risen)


def _state(spark: SparkSession, out: str, below: int | None = None) -> DataFrame:
    """What the last micro-batch, or the last one before ``below``, left for the next."""
    numbers = [int(name.removeprefix("batch=")) for name in file_names(spark, f"{out}/state") if name.startswith("batch=")]
    last = max((n for n in numbers if below is None or n < below), default=None)
    schema = f"{ROWS}, waits boolean, received timestamp"
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{out}/state/batch={last}")


def find_rises(messages: DataFrame, out: str, batch_id: int, threshold: float, late: str, lag: str) -> None:
    """One micro-batch: emit the rises that are certain now, and store the state and the account of late messages."""
    spark = messages.sparkSession
    decoded = decoded_samples(messages).withColumn("late", F.col("broker_timestamp") > F.col("ts") + F.expr(f"INTERVAL {late}"))
    decoded = decoded.select(*(c for c in _state(spark, out).columns if c not in ("waits", "received")), "broker_timestamp", "late")
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    counts = decoded.agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.count_if("late"), F.lit(0)).alias("late_messages"))
    counts.write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")

    # Each partition is in order of receipt, so the slowest one tells what can still come.
    state = _state(spark, out, batch_id)
    received = state.where("ts is null").select("partition", "received").unionByName(
        decoded.select("partition", F.col("broker_timestamp").alias("received"))).groupBy("partition").agg(
        F.max("received").alias("received"))
    received = received.persist(StorageLevel.MEMORY_AND_DISK)
    horizon = received.agg(F.min(F.col("received") - F.expr(f"INTERVAL {late}") - F.expr(f"INTERVAL {lag}"))).first()[0]
    rows = state.where("ts is not null").drop("received").unionByName(
        decoded.where("not late").drop("late", "broker_timestamp").withColumn("waits", F.lit(True)))
    rows = rows.withColumn("certain", ~F.col("waits") | F.coalesce(F.col("ts") <= F.lit(horizon), F.lit(False)))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    certain = rows.where("certain")
    rises(certain, threshold).where("waits").select(*(c.split()[0] for c in SPIKES.split(", "))).write.mode(
        "overwrite").parquet(f"{out}/spikes/batch={batch_id}")
    columns = [c for c in rows.columns if c not in ("waits", "certain")]
    last = certain.groupBy("device_id").agg(F.max_by(F.struct(*columns), F.struct(*ORDER)).alias("last")).select(
        "last.*", F.lit(False).alias("waits"))
    (rows.where("not certain").drop("certain").unionByName(last).unionByName(received, allowMissingColumns=True)
     .write.mode("overwrite").parquet(f"{out}/state/batch={batch_id}"))
    for frame in (rows, received, decoded):
        frame.unpersist()


def spike_stream(messages: DataFrame, out: str, checkpoint: str, threshold: float = 5.0, late: str = "1 minute",
                 lag: str = "5 minutes", once: bool = True):
    """Emit each rise above ``threshold`` of GPU or CPU temperature between a device's neighbouring messages.

    Messages received more than ``late`` after their time take no part; ``{out}/late``
    counts them for each micro-batch.  ``lag`` is how far the stream may be behind in
    one partition of the topic compared with another.
    """
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: find_rises(df, out, batch_id, threshold, late, lag)))
    return _finish(writer, once)


def spikes_so_far(spark: SparkSession, out: str, threshold: float = 5.0) -> DataFrame:
    """The emitted rises, and those among the messages of the last minutes, which the stream still holds back."""
    columns = [c.split()[0] for c in SPIKES.split(", ")]
    waiting = rises(_state(spark, out).where("ts is not null"), threshold).where("waits").select(*columns)
    if not exists(spark, f"{out}/spikes"):
        return waiting
    return spark.read.schema(SPIKES).parquet(f"{out}/spikes").select(*columns).unionByName(waiting)
