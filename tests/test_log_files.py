"""Uploaded log files, plain and gzipped, become numbered lines; the files are made up here."""

import gzip
import os
import tempfile
from thermalytics.sources.logs import read_log_files, read_stored_files

FILES = {
    "a+b ü%.txt": "Date,°C\r\n\n1\t\n\n".encode(),
    "latin.txt": b"Date,\xb0C\nx\x85y",
    "packed.txt.gz": gzip.compress(b"one\ntwo"),
    "broken.txt.gz": gzip.compress(b"one\ntwo" * 50)[:-9],
    "plain-text.gz": b"one\ntwo",
    "none.txt": b"",
    "blank.txt": b"\n",
}
LINES = {
    "a+b ü%.txt": ["Date,°C\r", "", "1\t", ""],
    "latin.txt": ["Date,°C", "x\x85y"],
    "packed.txt.gz": ["one", "two"],
    "blank.txt": [""],
}


def test_stored_files(spark):
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in FILES.items()], "path string, content binary")
    rows = read_stored_files(files).collect()
    expected = {(p, n, line) for p, lines in LINES.items() for n, line in enumerate(lines)}
    assert {(r.file_path, r.line_no, r.line) for r in rows if r.problem is None} == expected
    assert {r.file_path for r in rows if r.problem} == FILES.keys() - LINES.keys()


def test_blank_last_lines_of_a_folder_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(folder, "a.txt"), "wb") as file:
        file.write(b"head\n\n\n")
    assert sorted((r.line_no, r.line) for r in read_log_files(spark, folder).collect()) == [(0, "head"), (1, ""), (2, "")]
