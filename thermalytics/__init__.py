"""Spark-native analytics for GPU and CPU sensor telemetry.

The package turns raw sensor logs, broker messages and point-store writes from a
fleet of devices into typed DataFrames, and computes alerts, windowed metrics,
daily and hourly reports, spikes, correlations, downsampled series, percentiles,
histograms, duty cycles, session labels and health checks on top of them.

Layout:

* ``sources``   -- readers that turn stored tables, logs and topics into DataFrames
* ``functions`` -- column expressions shared by the operators (cell parsing, time, bands)
* ``operators`` -- ``DataFrame -> DataFrame`` transforms; they never touch storage
* ``sinks``     -- writers: point store upserts, archives, exports, history
* ``streaming`` -- Structured Streaming jobs built from the same operators
* ``plans``     -- named jobs of the form ``(spark, root) -> DataFrame`` that read
                   the stored tables under ``root`` and run one analysis end to end
"""

__version__ = "0.1.0"
