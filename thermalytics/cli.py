"""Command line: run a named job over a data root and write its result, or
start the live streams on the broker topic.

    python -m thermalytics.cli run history.daily_statistics --root /data/telemetry --out /out/daily
    python -m thermalytics.cli live --brokers broker:9092 --out /out/live

``run`` takes ``<module>.<function>`` from :mod:`thermalytics.plans`; the
result is written as Parquet (or CSV with ``--format csv``) to a new folder.  ``live`` starts
the history, window, critical-alert and point-loader streams, each with its
own checkpoint under ``--out``, and runs until stopped.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def run_job(spark: SparkSession, job: str, root: str, out: str, fmt: str = "parquet") -> None:
    module, _, func = job.rpartition(".")
    fn = getattr(importlib.import_module(f"thermalytics.plans.{module}"), func)
    df = fn(spark, root)
    # A new output folder per run: an existing path is an error, never replaced.
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(out)


def start_live(spark: SparkSession, brokers: str, out: str, topic: str = "gpu-metrics") -> list:
    from thermalytics.catalog import SENSORS, generic_name
    from thermalytics.sources.topic import read_topic
    from thermalytics.streaming import live

    curated = {generic_name(header): name for header, name in SENSORS if name}
    queries = live.run_live_job(read_topic(spark, brokers, topic), out, once=False)
    queries.append(live.critical_stream(read_topic(spark, brokers, topic), f"{out}/critical",
                                        f"{out}/_checkpoints/critical", once=False))
    queries.append(live.points_stream(spark, read_topic(spark, brokers, topic), f"{out}/points",
                                      f"{out}/_checkpoints/points", curated, once=False))
    return queries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="thermalytics")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("run", help="run one job and write its result")
    r.add_argument("job", help="<module>.<function> in thermalytics.plans")
    r.add_argument("--root", required=True, help="folder holding the stored tables")
    r.add_argument("--out", required=True, help="where to write the result")
    r.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    lv = sub.add_parser("live", help="start the live streams on the broker topic")
    lv.add_argument("--brokers", required=True)
    lv.add_argument("--out", required=True)
    lv.add_argument("--topic", default="gpu-metrics")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"thermalytics-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "run":
        run_job(spark, args.job, args.root, args.out, args.format)
    else:
        start_live(spark, args.brokers, args.out, args.topic)
        spark.streams.awaitAnyTermination()  # one failed stream ends the command with its error


if __name__ == "__main__":
    main()
