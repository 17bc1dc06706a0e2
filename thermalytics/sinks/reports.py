"""The nightly report tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from thermalytics.operators import reports, spikes


def write_reports(samples: DataFrame, out: str, spike_threshold: float = 5.0) -> DataFrame:
    """Overwrite ``daily_statistics``, ``hourly_patterns``, ``temperature_spikes``,
    ``correlations`` and ``summary`` under ``out``; return the summary.

    History is read once: the typed samples are persisted (memory, spilling to
    disk; lost blocks are recomputed from the scan) and every report reads them.
    """
    cached = samples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "daily_statistics": reports.daily_statistics(cached, exact=True),
            "hourly_patterns": reports.hourly_patterns(cached),
            "temperature_spikes": spikes.temperature_spikes(cached, threshold=spike_threshold),
            "correlations": reports.metric_correlations(cached, nulls="zero"),
            "summary": reports.summary_report(cached),
        }
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{out}/{name}")
    finally:
        cached.unpersist()
    return samples.sparkSession.read.parquet(f"{out}/summary")
