"""Publishing sample messages to the sample topic.

With ``brokers`` the messages go to a broker topic through Spark's Kafka sink,
waiting for all in-sync replicas (``acks=all``); the Kafka connector must be on
the classpath.  Without brokers they are appended to a folder in the broker's
record shape (``key, value, topic``), which the topic readers accept as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC = "gpu-metrics"


def publish(messages: DataFrame, topic: str = TOPIC, brokers: str | None = None,
            path: str | None = None, extra: list[str] | None = None) -> None:
    """Publish ``messages`` (string or binary ``key`` and ``value``)."""
    recs = messages.select(F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"), *(extra or []))
    if brokers:
        (recs.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", brokers).option("topic", topic)
         .option("kafka.acks", "all").option("kafka.compression.type", "gzip")
         .option("kafka.retries", 3).save())
    elif path:
        recs.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
    else:
        raise ValueError("give brokers or a folder path")
