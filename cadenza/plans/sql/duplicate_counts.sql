-- Surplus whole-row copies (ignoring line_no, ingested_at) and surplus track ids.
WITH lines AS (
  SELECT DISTINCT ON (line_no)
         line_no,
         track_id,
         track_name,
         track_artist,
         CASE WHEN isnan(track_popularity) THEN NULL ELSE track_popularity END AS track_popularity,
         track_album_id,
         track_album_name,
         track_album_release_date,
         playlist_name,
         playlist_id,
         playlist_genre,
         playlist_subgenre,
         CASE WHEN isnan(danceability) THEN NULL ELSE danceability END AS danceability,
         CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
         CASE WHEN isnan(key) THEN NULL ELSE key END AS key,
         CASE WHEN isnan(loudness) THEN NULL ELSE loudness END AS loudness,
         CASE WHEN isnan(mode) THEN NULL ELSE mode END AS mode,
         CASE WHEN isnan(speechiness) THEN NULL ELSE speechiness END AS speechiness,
         CASE WHEN isnan(acousticness) THEN NULL ELSE acousticness END AS acousticness,
         CASE WHEN isnan(instrumentalness) THEN NULL ELSE instrumentalness END AS instrumentalness,
         CASE WHEN isnan(liveness) THEN NULL ELSE liveness END AS liveness,
         CASE WHEN isnan(valence) THEN NULL ELSE valence END AS valence,
         CASE WHEN isnan(tempo) THEN NULL ELSE tempo END AS tempo,
         CASE WHEN isnan(duration_ms) THEN NULL ELSE duration_ms END AS duration_ms,
         ingested_at
  FROM playlist_tracks
  WHERE line_no IS NOT NULL AND track_id IS NOT NULL
  ORDER BY line_no)
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT track_id, track_name, track_artist, track_popularity, track_album_id, track_album_name, track_album_release_date, playlist_name, playlist_id, playlist_genre, playlist_subgenre, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms FROM lines)) AS duplicate_rows,
       count(*) - count(DISTINCT track_id) AS duplicate_track_ids
FROM lines
