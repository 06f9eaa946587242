"""Small made-up tables for unit tests."""

from __future__ import annotations

import datetime as dt

from cadenza.schema import EXPORT_SCHEMA, FEATURES

BASE_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def export_rows(spark, rows: list[dict]):
    """Export lines from partial dicts; unspecified features default to 0.5."""
    full = []
    for i, r in enumerate(rows):
        line = {f.name: None for f in EXPORT_SCHEMA.fields}
        line.update({f: 0.5 for f in FEATURES})
        line.update(
            line_no=i + 1,
            track_id=f"t{i}",
            track_name=f"song {i}",
            track_artist="artist",
            playlist_genre="pop",
            playlist_id="p1",
            track_popularity=50.0,
            ingested_at=BASE_TIME + dt.timedelta(minutes=i),
        )
        line.update(r)
        full.append(tuple(line[f.name] for f in EXPORT_SCHEMA.fields))
    return spark.createDataFrame(full, EXPORT_SCHEMA)
