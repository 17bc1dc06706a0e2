"""The sample topic on a broker, read through Spark's Kafka source.

The Kafka connector must be on the classpath.  The result has the broker's
record shape (``key, value, topic, partition, offset, timestamp,
timestampType``), which :func:`thermalytics.operators.messages.decode_messages`
takes; a folder of such records (see :mod:`thermalytics.sinks.topic`) works
the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC = "gpu-metrics"


def read_topic(spark: SparkSession, brokers: str, topic: str = TOPIC, start: str = "latest",
               stream: bool = True, max_offsets: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; ``start`` is 'latest', 'earliest' or a JSON offset map."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", start))
    if stream and max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()
