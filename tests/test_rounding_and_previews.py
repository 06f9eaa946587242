"""Ratios on rounding edges, previews of short tables, CSV deliveries, and streams
whose files arrive out of time order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.functions.numeric import exact_ratio
from cadenza.operators.profiling import head_preview
from cadenza.schema import EXPORT_SCHEMA
from cadenza.sources.csv_delivery import FIELDS, numbered_lines, parse_files
from cadenza.streaming import quality
from tests.helpers import BASE_TIME, export_rows


@pytest.mark.parametrize(
    ("num", "den", "places", "expected"),
    [(63, 103, 4, 0.6117), (95, 107, 4, 0.8879), (50, 111, 4, 0.4505), (1, 8, 2, 0.12), (3, 8, 2, 0.38), (-1, 8, 2, -0.12), (0, 5, 4, 0.0), (1, 0, 4, None)],
)
def test_ratio_is_rounded_once(spark, num, den, places, expected):
    row = spark.createDataFrame([(num, den)], "n long, d long").select(exact_ratio(F.col("n"), F.col("d"), places)).first()
    assert row[0] == expected


@pytest.mark.parametrize("lines", [1, 2, 4])
def test_preview_of_a_short_table(spark, lines):
    rows = {r.column_name: r for r in head_preview(export_rows(spark, [{}] * lines)).collect()}
    shown = [rows["track_id"][f"value_{k}"] for k in (1, 2, 3)]
    assert shown == [f"t{k}" if k < lines else None for k in range(3)]


def test_csv_delivery(spark):
    # Made-up files: a quoted line break, doubled quotes, tokens, and a header alone.
    header = ",".join(f.name for f in FIELDS)
    filler = {f.name: "" for f in FIELDS}

    def line(**values):
        return ",".join((filler | values).values())

    first = header + "\r\n" + line(track_id="a", track_name='"x\n""y"", \\"', tempo="1e2") + "\r\n\r\n" + line(track_id="b", track_name=" NA", track_artist='"#N/A"')
    second = header + "\n" + line(track_id="c", track_name="none", tempo="nan") + "\n"
    files = spark.createDataFrame([(9, second), (2, first), (5, header)], "file_no long, content string")
    rows = {r.line_no: r for r in numbered_lines(parse_files(files)).collect()}
    assert [rows[k].track_id for k in range(3)] == ["a", "b", "c"]
    assert (rows[0].track_name, rows[0].tempo) == ('x\n"y", \\', 100.0)
    assert (rows[1].track_name, rows[1].track_artist) == (" NA", None)
    assert (rows[2].track_name, rows[2].tempo) == ("none", None)


def test_quality_counts_whatever_the_order_of_files(spark, tmp_path):
    lines = export_rows(spark, [{"ingested_at": BASE_TIME + dt.timedelta(days=k % 10), "line_no": k % 40 + 1} for k in range(60)])
    lines = lines.dropDuplicates(["line_no"]).union(lines.dropDuplicates(["line_no"]).limit(5)).cache()
    staged, run = str(tmp_path / "staged"), lambda: quality.run(spark, str(tmp_path / "staged"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for part in range(4):  # each file spans the whole period, and the stream restarts for each
        spark.createDataFrame(lines.where(F.col("line_no") % 4 == part).collect(), EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(staged)
        counts = run()
    expected = quality.quality_counts(lines.dropDuplicates(["line_no"]))
    assert sorted(map(str, counts.collect())) == sorted(map(str, expected.collect()))
