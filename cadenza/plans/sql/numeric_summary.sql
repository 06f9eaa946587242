-- Count, mean, sample deviation, min, quartiles and max of the numeric raw columns (3 places).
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
SELECT 'track_popularity' AS column_name, count(track_popularity) AS count, round_even(avg(track_popularity), 3) + 0.0 AS mean,
         round_even(stddev_samp(track_popularity), 3) + 0.0 AS std, round_even(min(track_popularity), 3) + 0.0 AS min,
         round_even(quantile_cont(track_popularity, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(track_popularity, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(track_popularity, 0.75), 3) + 0.0 AS q75, round_even(max(track_popularity), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'danceability' AS column_name, count(danceability) AS count, round_even(avg(danceability), 3) + 0.0 AS mean,
         round_even(stddev_samp(danceability), 3) + 0.0 AS std, round_even(min(danceability), 3) + 0.0 AS min,
         round_even(quantile_cont(danceability, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(danceability, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(danceability, 0.75), 3) + 0.0 AS q75, round_even(max(danceability), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'energy' AS column_name, count(energy) AS count, round_even(avg(energy), 3) + 0.0 AS mean,
         round_even(stddev_samp(energy), 3) + 0.0 AS std, round_even(min(energy), 3) + 0.0 AS min,
         round_even(quantile_cont(energy, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(energy, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(energy, 0.75), 3) + 0.0 AS q75, round_even(max(energy), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'key' AS column_name, count(key) AS count, round_even(avg(key), 3) + 0.0 AS mean,
         round_even(stddev_samp(key), 3) + 0.0 AS std, round_even(min(key), 3) + 0.0 AS min,
         round_even(quantile_cont(key, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(key, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(key, 0.75), 3) + 0.0 AS q75, round_even(max(key), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'loudness' AS column_name, count(loudness) AS count, round_even(avg(loudness), 3) + 0.0 AS mean,
         round_even(stddev_samp(loudness), 3) + 0.0 AS std, round_even(min(loudness), 3) + 0.0 AS min,
         round_even(quantile_cont(loudness, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(loudness, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(loudness, 0.75), 3) + 0.0 AS q75, round_even(max(loudness), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'mode' AS column_name, count(mode) AS count, round_even(avg(mode), 3) + 0.0 AS mean,
         round_even(stddev_samp(mode), 3) + 0.0 AS std, round_even(min(mode), 3) + 0.0 AS min,
         round_even(quantile_cont(mode, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(mode, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(mode, 0.75), 3) + 0.0 AS q75, round_even(max(mode), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'speechiness' AS column_name, count(speechiness) AS count, round_even(avg(speechiness), 3) + 0.0 AS mean,
         round_even(stddev_samp(speechiness), 3) + 0.0 AS std, round_even(min(speechiness), 3) + 0.0 AS min,
         round_even(quantile_cont(speechiness, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(speechiness, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(speechiness, 0.75), 3) + 0.0 AS q75, round_even(max(speechiness), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'acousticness' AS column_name, count(acousticness) AS count, round_even(avg(acousticness), 3) + 0.0 AS mean,
         round_even(stddev_samp(acousticness), 3) + 0.0 AS std, round_even(min(acousticness), 3) + 0.0 AS min,
         round_even(quantile_cont(acousticness, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(acousticness, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(acousticness, 0.75), 3) + 0.0 AS q75, round_even(max(acousticness), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'instrumentalness' AS column_name, count(instrumentalness) AS count, round_even(avg(instrumentalness), 3) + 0.0 AS mean,
         round_even(stddev_samp(instrumentalness), 3) + 0.0 AS std, round_even(min(instrumentalness), 3) + 0.0 AS min,
         round_even(quantile_cont(instrumentalness, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(instrumentalness, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(instrumentalness, 0.75), 3) + 0.0 AS q75, round_even(max(instrumentalness), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'liveness' AS column_name, count(liveness) AS count, round_even(avg(liveness), 3) + 0.0 AS mean,
         round_even(stddev_samp(liveness), 3) + 0.0 AS std, round_even(min(liveness), 3) + 0.0 AS min,
         round_even(quantile_cont(liveness, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(liveness, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(liveness, 0.75), 3) + 0.0 AS q75, round_even(max(liveness), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'valence' AS column_name, count(valence) AS count, round_even(avg(valence), 3) + 0.0 AS mean,
         round_even(stddev_samp(valence), 3) + 0.0 AS std, round_even(min(valence), 3) + 0.0 AS min,
         round_even(quantile_cont(valence, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(valence, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(valence, 0.75), 3) + 0.0 AS q75, round_even(max(valence), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'tempo' AS column_name, count(tempo) AS count, round_even(avg(tempo), 3) + 0.0 AS mean,
         round_even(stddev_samp(tempo), 3) + 0.0 AS std, round_even(min(tempo), 3) + 0.0 AS min,
         round_even(quantile_cont(tempo, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(tempo, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(tempo, 0.75), 3) + 0.0 AS q75, round_even(max(tempo), 3) + 0.0 AS max FROM lines
  UNION ALL SELECT 'duration_ms' AS column_name, count(duration_ms) AS count, round_even(avg(duration_ms), 3) + 0.0 AS mean,
         round_even(stddev_samp(duration_ms), 3) + 0.0 AS std, round_even(min(duration_ms), 3) + 0.0 AS min,
         round_even(quantile_cont(duration_ms, 0.25), 3) + 0.0 AS q25, round_even(quantile_cont(duration_ms, 0.5), 3) + 0.0 AS q50,
         round_even(quantile_cont(duration_ms, 0.75), 3) + 0.0 AS q75, round_even(max(duration_ms), 3) + 0.0 AS max FROM lines
