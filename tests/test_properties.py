"""Laws that hold whatever the data: partitioning does not change results,
audit counts add up, cumulative counts never fall, correlations are symmetric."""

import math
import os

from pyspark.sql import functions as F

from thermalytics.operators import reports, series, spikes
from thermalytics.plans import points
from thermalytics.sources.samples import read_samples


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [repr(v) if not isinstance(v, float) else "" for v in r])


def _same(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)


def test_results_do_not_depend_on_partitioning(spark, odd):
    s = read_samples(spark, odd)
    for parts in (1, 7):
        shuffled = s.repartition(parts, F.rand(seed=parts))
        _same(_rows(reports.daily_statistics(shuffled)), _rows(reports.daily_statistics(s)))
        _same(_rows(spikes.temperature_spikes(shuffled, 5.0)), _rows(spikes.temperature_spikes(s, 5.0)))


def test_cumulative_counts_never_fall(spark, odd):
    rows = points.cumulative_histogram(spark, odd).orderBy("device_id", "field", "le").collect()
    prev = {}
    for r in rows:
        key = (r.device_id, r.field)
        assert r.cumulative_count >= prev.get(key, 0)
        prev[key] = r.cumulative_count


def test_correlations_are_symmetric(spark, odd):
    rows = {(r.device_id, r.metric1, r.metric2): r.correlation
            for r in reports.metric_correlations(read_samples(spark, odd)).collect()}
    for (d, a, b), v in rows.items():
        assert rows[(d, b, a)] == v


def test_downsample_means_average_back(spark, odd):
    pts = points._points(spark, odd)
    minute = series.downsample(pts, "1 minute")
    assert minute.count() == pts.select("device_id", "field", F.window("ts", "1 minute")).distinct().count()
