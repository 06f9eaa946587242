-- Null count and percentage for every raw column with nulls.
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
  ORDER BY line_no),
per_col AS (
  SELECT 'line_no' AS column_name, count(*) FILTER (WHERE line_no IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'track_name' AS column_name, count(*) FILTER (WHERE track_name IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'track_artist' AS column_name, count(*) FILTER (WHERE track_artist IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'track_popularity' AS column_name, count(*) FILTER (WHERE track_popularity IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'track_album_id' AS column_name, count(*) FILTER (WHERE track_album_id IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'track_album_name' AS column_name, count(*) FILTER (WHERE track_album_name IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'track_album_release_date' AS column_name, count(*) FILTER (WHERE track_album_release_date IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'playlist_name' AS column_name, count(*) FILTER (WHERE playlist_name IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'playlist_id' AS column_name, count(*) FILTER (WHERE playlist_id IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'playlist_genre' AS column_name, count(*) FILTER (WHERE playlist_genre IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'playlist_subgenre' AS column_name, count(*) FILTER (WHERE playlist_subgenre IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'danceability' AS column_name, count(*) FILTER (WHERE danceability IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'energy' AS column_name, count(*) FILTER (WHERE energy IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'key' AS column_name, count(*) FILTER (WHERE key IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'loudness' AS column_name, count(*) FILTER (WHERE loudness IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'mode' AS column_name, count(*) FILTER (WHERE mode IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'speechiness' AS column_name, count(*) FILTER (WHERE speechiness IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'acousticness' AS column_name, count(*) FILTER (WHERE acousticness IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'instrumentalness' AS column_name, count(*) FILTER (WHERE instrumentalness IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'liveness' AS column_name, count(*) FILTER (WHERE liveness IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'valence' AS column_name, count(*) FILTER (WHERE valence IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'tempo' AS column_name, count(*) FILTER (WHERE tempo IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'duration_ms' AS column_name, count(*) FILTER (WHERE duration_ms IS NULL) AS null_count, count(*) AS n FROM lines
  UNION ALL SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count, count(*) AS n FROM lines)
SELECT column_name, null_count, round_even(100.0 * null_count / n, 2) + 0.0 AS null_pct FROM per_col WHERE null_count > 0
