import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cadenza.plans import merge
from cadenza.plans.catalog import catalog_for
from cadenza.sources import csv_files
from cadenza.sources.tables import read_export, table_path
from cadenza.streaming import  quality


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    # Made-up titles with commas, quotes, line breaks and non-Latin text.
    rows = [("a, \"quoted\" title", "line\nbreak", None, 1), ("", "звезда ✨ 夜", "x", 2)]
    df = spark.createDataFrame(rows, "a string, b string, c string, n int")
    folder = str(tmp_path / "out")
    assert not csv_files.write_csv(df.limit(0), folder)
    csv_files.write_csv(df, folder)
    back = csv_files.read_csv(spark, folder, "a string, b string, c string, n int")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[3]) == rows
    csv_files.write_csv(df.where("n = 2"), folder)
    assert csv_files.read_csv(spark, folder, "a string, b string, c string, n int").count() == 1


def split_by_time(src: str, dest: str, column: str, parts: int) -> None:
    """Copy a table as several files in arrival order, one per micro-batch."""
    table = pq.read_table(src).sort_by(column)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i, start in enumerate(range(0, table.num_rows, size)):
        pq.write_table(table.slice(start, size), os.path.join(dest, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def run_in_two_parts(tmp_path, src, column, start):
    """Feed half of the files, stop, feed the rest and restart on the same
    checkpoint; returns the folders used."""
    staged = str(tmp_path / "staged")
    split_by_time(src, str(tmp_path / "all"), column, 4)
    os.makedirs(staged)
    files = sorted(glob.glob(str(tmp_path / "all" / "*.parquet")))
    for f in files[:2]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    start(staged)
    for f in files[2:]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    start(staged)
    # A third start with nothing new must change nothing.
    start(staged)


def test_quality_counts_stream_matches_batch(spark, small_dir, tmp_path):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run_in_two_parts(tmp_path, table_path(small_dir, "playlist_tracks"), "ingested_at", lambda d: quality.run(spark, d, table, ckpt))
    def key(r):
        return tuple((v is None, "" if v is None else str(v)) for v in r)

    got = sorted(map(tuple, quality.run(spark, str(tmp_path / "staged"), table, ckpt).collect()), key=key)
    lines = catalog_for(spark, small_dir).lines
    assert got == sorted(map(tuple, quality.quality_counts(lines).collect()), key=key)


def test_csv_export_reader_keeps_text_order_and_types(spark, small_dir, tmp_path):
    from cadenza.sources.csv_export import read_export_csv

    lines = catalog_for(spark, small_dir).lines.orderBy("line_no").drop("line_no")
    folder = str(tmp_path / "csv")
    lines.coalesce(1).write.options(**csv_files.CSV_OPTIONS).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder)
    back = read_export_csv(spark, folder, null_tokens=())
    original = lines.collect()
    got = back.orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, len(original) + 1))
    assert [tuple(r)[1:] for r in got] == [tuple(r) for r in original]


def test_full_run_publishes_results_together(spark, small_dir, tmp_path, monkeypatch):
    from cadenza.plans import full_run

    out = str(tmp_path / "out")
    names = ["clean_catalog", "similar_tracks"]
    first = full_run.write_all(spark, small_dir, out, names).collect()
    again = full_run.write_all(spark, small_dir, out, names).collect()
    assert [r[:2] for r in first] == [r[:2] for r in again] and {r.path for r in first}.isdisjoint(r.path for r in again)
    assert first[0].rows == catalog_for(spark, small_dir).tracks.count() == full_run.read_result(spark, out, "clean_catalog").count()

    # A run that fails half way, or whose tables change, leaves the results before it in place.
    with pytest.raises(AttributeError):
        full_run.write_all(spark, small_dir, out, ["catalog_summary", "no_such_job"])
    states = iter(["before", "after"])
    monkeypatch.setattr(full_run, "source_state", lambda *_: next(states))
    with pytest.raises(RuntimeError):
        full_run.write_all(spark, small_dir, out, ["catalog_summary"])
    assert {r.path for r in spark.read.parquet(f"{out}/manifest").collect()} == {r.path for r in again}


def test_earlier_exports_stay_readable_by_time(spark, tmp_path):
    folder = str(tmp_path / "lists")
    days = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (1, 11, 21, 31)]
    assert csv_files.read_csv(spark, folder, "n int") is None
    csv_files.write_csv(spark.range(1).toDF("n"), folder, days[1])
    csv_files.write_csv(spark.range(0).toDF("n"), folder, days[2])
    csv_files.write_csv(spark.range(3).toDF("n"), folder, days[3])
    assert spark.read.option("header", True).csv(folder).count() == 3
    assert csv_files.read_csv(spark, folder, "n int", days[0]) is None
    counts = [csv_files.read_csv(spark, folder, "n int", day).count() for day in (days[1], days[2], days[3], None)]
    assert counts == [1, 1, 3, 3]
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(spark.range(1).toDF("n"), str(tmp_path / "other"))


def test_delivered_csv_records():
    from cadenza.sources.csv_delivery import FIELDS, records, number

    header = ",".join(f.name for f in FIELDS)
    rest = "," * (len(FIELDS) - 3)
    # Made-up records: a CR inside plain and quoted fields, both line ends, a blank line.
    content = f'{header}\r\na,x\ry,NA{rest}\n\nb,"q ""\r\n\r,", NA{rest}\r\nc,\ue000\r,z{rest}'
    assert [r[:3] for r in records(content)] == [["a", "x\ry", None], ["b", 'q "\r\n\r,', " NA"], ["c", "\ue000\r", "z"]]
    assert list(records(header)) == list(records("")) == []
    with pytest.raises(ValueError, match="record 2 has 2 fields"):
        list(records(f"{header}\na,b,c{rest}\na,b"))
    with pytest.raises(ValueError, match="lacks declared columns"):
        list(records("track_id,track_name\na,b"))
    assert [number(t) for t in ("1.5", "-2", ".5", "1e-3", "1_000", "inf", " 1", None)] == [1.5, -2, 0.5, 0.001, None, None, None, None]


def test_csv_missing_tokens(spark, tmp_path):
    from cadenza.schema import EXPORT_SCHEMA
    from cadenza.sources.csv_export import read_export_csv

    names = [f.name for f in EXPORT_SCHEMA.fields if f.name != "line_no"]
    base = {n: "" for n in names}
    base.update(danceability="0.5", energy="0.5", tempo="120", ingested_at="2026-03-01T00:00:00Z")
    # Made-up lines: NA tokens and a quoted comma, a quoted empty name and a bad number.
    first = dict(base, track_id="t1", track_name="NA", track_artist='"x, y"', track_popularity="12", playlist_genre="pop", tempo="NaN")
    second = dict(base, track_id="t2", track_name='""', track_artist="Artist", track_popularity="oops", playlist_genre="rock")
    path = tmp_path / "export.csv"
    body = [",".join(row[n] for n in names) for row in (first, second)]
    path.write_text(",".join(names) + "\n" + "\n".join(body) + "\n", encoding="utf-8")
    rows = {r.track_id: r for r in read_export_csv(spark, str(path)).collect()}
    assert rows["t1"].track_name is None and rows["t1"].track_artist == "x, y" and rows["t1"].tempo is None
    assert rows["t2"].track_name == "" and rows["t2"].track_popularity is None and rows["t2"].tempo == 120.0
    assert (rows["t1"].line_no, rows["t2"].line_no) == (1, 2)
