"""Logs that are uploaded again as they grow; the small logs are made up here."""

import gzip
import hashlib
import re
import tempfile
from itertools import groupby

import pyarrow.parquet as pq

from thermalytics.operators.ledger import file_change_gate
from thermalytics.sinks.point_store import upsert_points
from thermalytics.streaming.uploads import current_points, ingest_uploads, upload_ledger, upload_report

HEADER = "Date,GPU Temperature [°C],GPU Load [%],\n"
ONE, TWO = "2024-03-01 10:00:00,50,90,\n", "2024-03-01 10:00:01,51,95,\n"


def files(spark, contents):
    rows = [(f"landing/device_id=d/{time}_Log a.txt{'.gz' if content[:2] == b'\x1f\x8b' else ''}", bytearray(content))
            for time, content in contents.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def test_later_uploads_replace_earlier_ones(spark):
    out = tempfile.mkdtemp(prefix="uploads-")
    wrong = HEADER + ONE + "2024-03-01 09:00:00,99,99,\n"
    grown = (HEADER + ONE + TWO).encode()
    first = {"20240301_100000": wrong.encode(), "20240301_100100": b""}
    ingest_uploads(spark, files(spark, first), out)
    assert current_points(spark, out).where("measurement = 'gpu_metrics'").count() == 4
    every = first | {"20240301_100200": grown, "20240301_100300": gzip.compress(grown)}
    for _ in range(2):  # the second time brings nothing new
        ingest_uploads(spark, files(spark, every), out)
        report, = upload_report(spark, out).collect()
        assert (report.uploads_ingested, report.uploads_unchanged, report.uploads_failed) == (2, 1, 1)
        assert (report.log_name, report.records_parsed, report.scenario) == ("Log a", 2, "gaming")
        assert upload_ledger(spark, out).count() == 3
        points = current_points(spark, out).where("measurement = 'gpu_metrics'").collect()
        assert sorted(p.value for p in points) == [50, 51, 90, 95]
        assert {p.scenario for p in points} == {"gaming"}
    listing = upload_ledger(spark, out).selectExpr("path", "content_md5", "10000000L as size_bytes")
    assert file_change_gate(listing, upload_ledger(spark, out)).count() == 0


def cells(line):
    return [c.replace('"', "").strip(" \t\r") for c in re.findall(r'(?:^|,)((?:"[^"]*(?:"|$)|[^",])*)', line)]


def parsed(raw):
    """Accepted lines, other lines and scenario of one log, line by line."""
    try:
        lines = raw.decode().split("\n")
    except UnicodeDecodeError:
        lines = raw.decode("latin-1").split("\n")
    head, *data = [cells(line) for line in (lines if lines[-1] else lines[:-1])]
    names = {cell.split("[")[0].strip(): i for i, cell in enumerate(head)}
    good = [row for row in data if any(row) and len(row) == len(head)]
    date, load = names.get("Date"), names.get("GPU Load")
    loads = [float(row[load]) for row in good if date is not None and load is not None
             and re.fullmatch(r"\d{4}-(0\d|1[0-2])-([0-2]\d|3[01]) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", row[date])
             and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", row[load])]
    loads = [x for x in loads if x]
    scenario = "unknown" if not loads else "gaming" if sum(loads) / len(loads) > 30 else "idle"
    return len(good), len(data) - len(good), scenario


def expected(path):
    def log(row):
        folder, name = row["path"].rsplit("/", 1)
        return folder.split("device_id=")[1], re.sub(r"^\d{8}_\d{6}_|(\.txt)?(\.gz)?$", "", name)

    rows = pq.read_table(path).to_pylist()
    for key, uploads in groupby(sorted(rows, key=lambda r: (log(r), r["path"])), log):
        counts, last = [0, 0, 0], (None,) * 5
        for upload in uploads:
            try:
                raw = gzip.decompress(upload["content"]) if upload["path"].endswith(".gz") else upload["content"]
            except (OSError, EOFError):
                raw = b""
            digest = hashlib.md5(raw).hexdigest()
            outcome = 2 if not raw else 1 if digest == last[1] else 0
            counts[outcome] += 1
            if outcome == 0:
                last = (upload["path"], digest, *parsed(raw))
        yield (*key, *counts, *last)


def test_every_new_upload_is_archived(spark):
    out = tempfile.mkdtemp(prefix="uploads-")
    grown = {"20240301_100000": (HEADER + ONE).encode(), "20240301_100100": (HEADER + ONE + TWO).encode()}
    ingest_uploads(spark, files(spark, grown), out)
    archived = spark.read.text(f"{out}/archive/*").groupBy("source_file").count().collect()
    assert {r.source_file: r["count"] for r in archived} == {"20240301_100000_Log a": 1, "20240301_100100_Log a": 2}
    assert current_points(spark, out).where("measurement = 'gpu_metrics'").count() == 4
    assert upload_ledger(spark, out).where("s3_key is null").count() == 0


def test_each_measurement_is_loaded_by_itself(spark, monkeypatch):
    loads = []

    def load(*args, measurement=None, **options):
        loads.append(measurement)
        upsert_points(*args, measurement=measurement, **options)

    monkeypatch.setattr("thermalytics.streaming.uploads.upsert_points", load)
    out = tempfile.mkdtemp(prefix="uploads-")
    again = ONE.replace("50,90", "60,")  # the same second once more, without a load
    rows = [(path, bytearray((HEADER + ONE + again + TWO).encode())) for path in ("device_id=d/Log a.txt", "no device/Log a.txt")]
    ingest_uploads(spark, spark.createDataFrame(rows, "path string, content binary"), out)
    assert loads == ["gpu_metrics", "gpu_sessions"]
    points = current_points(spark, out).collect()
    for measurement in loads:
        for device in ("d", None):
            values = [p.value for p in points if (p.measurement, p.device_id) == (measurement, device)]
            assert sorted(values) == [51, 60, 90, 95]
