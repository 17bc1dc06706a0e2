"""Sample messages from the broker topic.

A message value is a UTF-8 JSON object with ``Date``, usually ``timestamp``
(ISO, no zone) and the sensor header names as numbers.  Decoding uses the
declared schema (two strings and 32 doubles); a reading that is absent, null,
text or not finite becomes null.  Undecodable values are marked, not dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalytics.catalog import HEADER_NAMES, READINGS, generic_name
from thermalytics.functions.numbers import finite_or_null
from thermalytics.functions.times import parse_iso, parse_log_date

CORRUPT = "_corrupt_record"


def message_schema(text_readings: bool = False) -> T.StructType:
    """``Date``, ``timestamp`` and the 32 sensors; readings as doubles, or as
    text to check only the JSON structure."""
    reading = T.StringType() if text_readings else T.DoubleType()
    return T.StructType(
        [T.StructField("Date", T.StringType()), T.StructField("timestamp", T.StringType())]
        + [T.StructField(h, reading) for h in HEADER_NAMES]
        + [T.StructField(CORRUPT, T.StringType())])


def one_object(text: Column) -> Column:
    """The text is one JSON object and nothing else; NaN and infinities count as numbers.

    In a list before another element such a text is the first of two, which a bracket,
    junk or a second object behind it would spoil.
    """
    plain = F.regexp_replace(text, r"(?<=[:\s])[+-]?(?:NaN|Infinity|INF)(?=\s*[,}])", "0")
    after = F.get_json_object(F.concat(F.lit("["), plain, F.lit(',"after"]')), "$[1]")
    return F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{")) & (after == "after")


def decode_messages(messages: DataFrame, headers: Sequence[str] = HEADER_NAMES) -> DataFrame:
    """Broker records to ``partition, offset, broker_timestamp, device_id,
    status, ts`` and one column per sensor under its generic name.

    ``status`` is 'bad_json' when the value is not a UTF-8 JSON object,
    'no_time' when neither ``timestamp`` nor ``Date`` is a valid time, else
    'ok'; time and readings are null unless 'ok'.  The value is parsed once
    with the typed schema; only values that this parse flags (a bad reading or
    bad JSON) are parsed again with text readings, to tell the two apart.
    """
    text = F.btrim(F.col("value").cast("string"), F.lit(" \t\r\n"))
    opts = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    typed = F.from_json(text, message_schema(), opts)
    m = messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_timestamp"),
        F.col("key").cast("string").alias("device_id"), text.alias("_text"), typed.alias("_m"))
    structure_ok = F.when(
        F.col(f"_m.{CORRUPT}").isNull(), F.lit(True)
    ).otherwise(F.from_json(F.col("_text"), message_schema(True), opts)[CORRUPT].isNull())
    is_object = F.coalesce(one_object(F.col("_text")), F.lit(False))
    good = (F.coalesce(F.is_valid_utf8(F.col("_text")), F.lit(False)) & F.col("_m").isNotNull()
            & is_object & structure_ok)
    ts = F.coalesce(parse_iso(F.col("_m.timestamp")), parse_log_date(F.col("_m.Date")))
    status = F.when(~good, F.lit("bad_json")).when(ts.isNull(), F.lit("no_time")).otherwise(F.lit("ok"))
    m = m.withColumn("status", status)
    ok = F.col("status") == "ok"
    return m.select(
        "partition", "offset", "broker_timestamp", "device_id", "status",
        F.when(ok, ts).alias("ts"),
        *[F.when(ok, finite_or_null(F.col("_m")[h])).alias(generic_name(h)) for h in headers],
    )


def decoded_samples(messages: DataFrame) -> DataFrame:
    """Only the messages that decoded with a time."""
    return decode_messages(messages).filter(F.col("status") == "ok").drop("status")


def sample_messages(samples: DataFrame) -> DataFrame:
    """Wide samples as topic messages: key = device id, value = a JSON object
    with ``Date``, ``timestamp`` and every reading under its header name
    (missing readings are JSON null; every key is present)."""
    fields = [F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("Date"),
              F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp")]
    fields += [F.col(c).alias(h) for c, h in READINGS.items()]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return samples.filter(F.col("ts").isNotNull()).select(
        F.col("device_id").alias("key"), "seq", value.alias("value"))


def late_message_report(decoded: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per device: decoded messages, how many arrived more than ``late_after_s``
    seconds after their sample time, and the worst delay in seconds."""
    delay = (F.unix_micros("broker_timestamp") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return decoded.select("device_id", delay.alias("_d")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_d") > late_after_s).alias("late_messages"),
        F.max("_d").alias("max_delay_s"),
    )


def readings_by_field(decoded: DataFrame, fields: dict[str, str], keys: Sequence[str]) -> DataFrame:
    """Unpivot chosen reading columns (column -> field) into ``field, value``,
    skipping null readings."""
    cols: list[Column] = [F.col(c).alias(f) for c, f in fields.items()]
    long = decoded.select(*keys, *cols).unpivot(list(keys), list(fields.values()), "field", "value")
    return long.filter(F.col("value").isNotNull())


def delivery_check(messages: DataFrame, fields: dict[str, str], history: DataFrame, points: DataFrame) -> DataFrame:
    """Per device with any message: what was sent, what each store holds, and whether that is complete.

    ``history`` has a row for every decoded message, and ``points``, which may be None
    for an empty store, the latest value of each field (reading column -> field) and
    time.  Both are counted as they are stored.
    """
    # Every message is decoded once; one of a device and second with a reading makes that point due.
    sent = decode_messages(messages).groupBy("device_id", "ts").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("status") != "ok").alias("rejected"),
        *(F.max(F.col(reading).isNotNull().cast("long")).alias(field) for reading, field in fields.items()))
    due = sum((F.col(field) for field in fields.values()), F.lit(0).cast("long"))
    every = sent.select("device_id", "messages", "rejected", due.alias("points_due")).unionByName(
        history.select("device_id", F.lit(1).cast("long").alias("history_rows")), allowMissingColumns=True)
    points = history.limit(0) if points is None else points
    every = every.unionByName(points.select("device_id", F.lit(1).cast("long").alias("points_stored")), allowMissingColumns=True)
    names = ("messages", "rejected", "history_rows", "points_due", "points_stored")
    found = every.groupBy("device_id").agg(*(F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in names))
    complete = (F.col("history_rows") == F.col("messages") - F.col("rejected")) & (F.col("points_stored") == F.col("points_due"))
    return found.where("messages > 0").withColumn("complete", complete)
