"""Number formatting for line-protocol export reads back as the same double."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermalytics.functions.numbers import plain_decimal


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=20, max_size=200))
def test_plain_decimal_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", plain_decimal(F.col("v")).alias("s")).collect():
        assert "E" not in r.s and "." in r.s
        assert float(r.s) == r.v
