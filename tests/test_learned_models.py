"""Playlist continuation, genre prediction and song versions."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cadenza.operators import genre_model, songs
from cadenza.plans import jobs
from cadenza.plans.catalog import catalog_for
from cadenza.schema import Z_FEATURES
from cadenza.session import results_dir


def test_playlist_continuation_keeps_its_laws(spark, sf_dir):
    rows = jobs.playlist_continuation(spark, sf_dir).collect()
    playlists = defaultdict(dict)
    for r in catalog_for(spark, sf_dir).lines.select("playlist_id", "track_id", "line_no").collect():
        own = playlists[r.playlist_id]
        own[r.track_id] = min(r.line_no, own.get(r.track_id, r.line_no))
    last = {p: max(own, key=own.get) for p, own in playlists.items() if len(own) > 1}
    learning = {p: own.keys() - {last.get(p)} for p, own in playlists.items()}
    counts = Counter(t for own in learning.values() for t in own)
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.playlist_id, r.rank)):
        lists[r.playlist_id].append(r)
    assert lists.keys() == playlists.keys()
    for p, found in lists.items():
        tracks = {r.track_id for r in found}
        assert [r.rank for r in found] == list(range(1, 101)) and len(tracks) == 100
        assert tracks <= counts.keys() and tracks.isdisjoint(learning[p])
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))

    popular = sorted(counts, key=lambda t: (-counts[t], t))
    ours = sum(t in {r.track_id for r in lists[p]} for p, t in last.items())
    theirs = sum(t in [x for x in popular if x not in learning[p]][:100] for p, t in last.items())
    saved = spark.read.parquet(f"{results_dir(spark, sf_dir)}/playlist_continuation/hits").collect()
    assert {r.model: (r.playlists, r.hits) for r in saved} == {"co_occurrence": (len(last), ours), "popularity": (len(last), theirs)}
    assert ours >= theirs


def test_genre_prediction_is_as_good_as_the_nearest_mean(spark, sf_dir):
    tracks = catalog_for(spark, sf_dir).tracks
    found = jobs.genre_prediction(spark, sf_dir).toPandas().set_index("track_id")
    table = tracks.select("track_id", "row_no", "playlist_genre", *Z_FEATURES).toPandas()
    z, fold, genre = table[Z_FEATURES].to_numpy(), table["row_no"].to_numpy() % 5, table["playlist_genre"].to_numpy()
    nearest = np.empty(len(table), dtype=object)
    for f in range(5):
        means = {g: z[(fold != f) & (genre == g)].mean(0) for g in np.unique(genre[fold != f])}
        far = np.stack([((z[fold == f] - m) ** 2).sum(1) for m in means.values()])
        nearest[fold == f] = np.array(list(means), dtype=object)[far.argmin(0)]
    share = (found["playlist_genre"] == found["predicted_genre"]).mean()
    assert len(found) == len(table) and found["predicted_genre"].notna().all()
    assert (found.loc[table["track_id"], "fold"].to_numpy() == fold).all()
    assert share >= (nearest == genre).mean() - 0.02
    saved = {r.playlist_genre: r for r in spark.read.parquet(f"{results_dir(spark, sf_dir)}/genre_prediction/shares").collect()}
    assert abs(saved[None].share_right - share) < 1e-12 and saved[None].tracks == len(table)
    assert saved.keys() == {None, *genre}


def test_a_fold_is_predicted_without_its_own_tracks(spark):
    # The genre "odd" occurs in fold 0 only, so no track of that fold can be given it.
    rows = [(f"t{k}", k, "odd" if k % 5 == 0 else ("low", "high")[k % 2], *([float(k % 2) + k / 1000] * 2)) for k in range(40)]
    tracks = spark.createDataFrame(rows, "track_id string, row_no long, playlist_genre string, a double, b double")
    found = genre_model.predict_genres(tracks, features=["a", "b"]).collect()
    assert {r.predicted_genre for r in found if r.fold == 0} == {"low", "high"}
    assert all(r.predicted_genre is None for r in genre_model.predict_genres(tracks.where("row_no = 5"), features=["a", "b"]).collect())


def test_song_versions(spark):
    rows = [
        ("a", 0, "Café", "X", 10.0), ("b", 1, " CAFE\u0301\u3000", "x\t", 50.0), ("c", 2, "café", "X ", 50.0), ("d", 3, "Cafe", "X", None),
        ("e", 4, "cafe", "x", None), ("f", 5, " ", "", 1.0), ("g", 6, "", " ", 2.0), ("h", 7, "Cafe - Remix", "X", 3.0),
    ]
    tracks = spark.createDataFrame(rows, "track_id string, row_no long, track_name string, track_artist string, track_popularity double")
    found = {r.track_id: tuple(r)[1:] for r in songs.song_versions(tracks).collect()}
    assert found == {
        "a": ("b", 3, False), "b": ("b", 3, True), "c": ("b", 3, False), "d": ("d", 2, True), "e": ("d", 2, False),
        "f": ("g", 2, False), "g": ("g", 2, True), "h": ("h", 1, True),
    }
    shouted = tracks.withColumn("track_name", F.upper("track_name"))
    assert {r.track_id: r.song_id for r in songs.song_versions(shouted).collect()} == {t: v[0] for t, v in found.items()}
