"""Decoding broker records; the records are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from thermalytics.functions.numbers import plain_decimal
from thermalytics.operators import messages as M

from .helpers import samples

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
          "timestamp timestamp, timestampType int")


def rec(offset, value, key=b"dev-a"):
    return (key, value, "gpu-metrics", 0, offset, dt.datetime(2024, 3, 1, 0, 5, 0), 0)


def test_decode_statuses_and_readings(spark):
    rows = [
        rec(0, b'{"Date": "2024-03-01 00:00:00", "GPU Temperature": 50.5, "GPU Load": "-"}'),
        rec(1, b'{"timestamp": "2024-03-01T00:00:01", "GPU Temperature": NaN, "GPU Load": Infinity}'),
        rec(2, b'{"Date": "bad", "GPU Temperature": 40}'),
        rec(3, b"heartbeat"),
        rec(4, b'{"Date": "2024-03-01 00:00:0'),
        rec(5, b"[1, 2]"),
        rec(6, b'{"Date": "2024-03-01 00:00:06", "GPU Temperature": "64.5", "Board Power Draw": null}', key=None),
        rec(7, b'\xff\xfe{"Date": "2024-03-01 00:00:07"}'),
    ]
    d = M.decode_messages(spark.createDataFrame(rows, SCHEMA)).orderBy("offset").collect()
    assert [r.status for r in d] == ["ok", "ok", "no_time", "bad_json", "bad_json", "bad_json", "ok", "bad_json"]
    assert (d[0].gpu_temperature, d[0].gpu_load) == (50.5, None)
    assert (d[1].gpu_temperature, d[1].gpu_load) == (None, None)
    assert d[2].ts is None and d[2].gpu_temperature is None
    assert d[6].device_id is None and d[6].gpu_temperature is None


def test_published_messages_round_trip(spark):
    df = samples(spark, [{"gpu_temperature": 50.0, "gpu_load": None}, {"gpu_temperature": 51.5}])
    msgs = M.sample_messages(df).collect()
    body = json.loads(msgs[0].value)
    assert body["Date"] == "2024-03-01 10:00:00" and body["timestamp"] == "2024-03-01T10:00:00"
    assert body["GPU Temperature"] == 50.0 and "GPU Load" in body and body["GPU Load"] is None
    records = spark.createDataFrame(
        [(m.key.encode(), m.value.encode(), "gpu-metrics", 0, m.seq, dt.datetime(2024, 3, 1), 0) for m in msgs],
        SCHEMA)
    back = M.decoded_samples(records).orderBy("offset").collect()
    assert [r.gpu_temperature for r in back] == [50.0, 51.5]


def test_plain_decimal(spark):
    vals = [1750.0, 0.725, 1e7, 1e-4, -2.5e-5, 123456789.125, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.s for r in df.select(plain_decimal(F.col("v")).alias("s")).collect()]
    assert got == ["1750.0", "0.725", "10000000.0", "0.0001", "-0.000025", "123456789.125", "0.0"]
    assert [float(s) for s in got] == vals


def test_text_after_the_object_is_rejected(spark):
    good = b'{"Date": "2024-03-01 00:00:00"}'
    rows = [rec(i, good + tail) for i, tail in enumerate((b"", b" \n", b"]", b"] junk", b"}", b"x", b" {}", b",{}", b',{}] x'))]
    d = M.decode_messages(spark.createDataFrame(rows, SCHEMA)).orderBy("offset").collect()
    assert [r.status for r in d] == ["ok"] * 2 + ["bad_json"] * 7
