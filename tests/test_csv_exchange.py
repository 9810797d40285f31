"""CSV hand-offs keep or normalise cells as each reader promises."""

from __future__ import annotations

import csv
import datetime
import glob
import os

import pytest

from parcelkit.sources.tables import read_csv, read_exact_csv, write_csv, write_exact_csv

# Made up for the test: texts that are easily lost or changed in a CSV file.
AWKWARD = [
    None, "", " ", "  both ends ", "NA", "nan", "null", "NULL", "NaN", '"', '""', 'a "quoted" word', "\\", "ends in \\",
    '\\"', "a,b", "line\nbreak", "carriage\r\nreturn", "lone\rreturn", "\n", "₹ 5,000 ★", "#comment", "\ttab\t", "\\N", "'", '"open', " ", "​",
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_every_cell_survives(spark, tmp_path, zone):
    when = datetime.datetime(2024, 3, 31, 1, 30, 0, 123456, tzinfo=datetime.timezone.utc)
    rows = [(i, text, 0.1 + 0.2 * i, when, AWKWARD[-1 - i]) for i, text in enumerate(AWKWARD)]
    rows += [(None, None, None, None, None), (-1, "", float("inf"), None, ""), (2**40, "x", 1e-300, None, None)]
    df = spark.createDataFrame(rows, "n long, text string, x double, t timestamp, last string")
    before = spark.conf.get("spark.sql.session.timeZone")
    path = str(tmp_path / "out")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        write_exact_csv(df, path)
        spark.conf.set("spark.sql.session.timeZone", before)
        back = read_exact_csv(spark, path, df.schema)
        assert back.schema == df.schema
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_other_tools_can_read_the_files(spark, tmp_path):
    df = spark.createDataFrame([(1, text) for text in AWKWARD if text], "n long, text string").coalesce(1)
    write_exact_csv(df, str(tmp_path / "out"))
    (path,) = glob.glob(os.path.join(tmp_path, "out", "*.csv"))
    with open(path, encoding="utf-8", newline="") as file:
        rows = list(csv.reader(file))
    assert rows[0] == ["n", "text"]
    assert [text for _, text in rows[1:]] == [text for text in AWKWARD if text]


def test_plain_reader_turns_missing_tokens_into_null(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, "a,b"), (2, "NA"), (3, None), (4, "nan")], "n long, text string"), str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"))
    assert {(r.n, r.text) for r in back.collect()} == {("1", "a,b"), ("2", None), ("3", None), ("4", None)}
