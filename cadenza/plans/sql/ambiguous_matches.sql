-- Requests with several exact matches: their number and the first three ids.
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
kept AS (
  SELECT * FROM lines
  WHERE track_name IS NOT NULL AND track_artist IS NOT NULL AND playlist_genre IS NOT NULL),
medians AS (
  SELECT median(danceability) AS m_danceability,
         median(energy) AS m_energy,
         median(loudness) AS m_loudness,
         median(speechiness) AS m_speechiness,
         median(acousticness) AS m_acousticness,
         median(instrumentalness) AS m_instrumentalness,
         median(liveness) AS m_liveness,
         median(valence) AS m_valence,
         median(tempo) AS m_tempo,
         median(duration_ms) AS m_duration_ms
  FROM kept),
firsts AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1),
catalog AS (
  SELECT track_id,
         CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS row_no,
         line_no,
         track_name,
         track_artist,
         track_popularity,
         track_album_id,
         track_album_name,
         track_album_release_date,
         playlist_name,
         playlist_id,
         playlist_genre,
         playlist_subgenre,
         CASE WHEN coalesce(danceability, m_danceability) < 0 THEN 0.0 WHEN coalesce(danceability, m_danceability) > 1 THEN 1.0 ELSE coalesce(danceability, m_danceability) END AS danceability,
         CASE WHEN coalesce(energy, m_energy) < 0 THEN 0.0 WHEN coalesce(energy, m_energy) > 1 THEN 1.0 ELSE coalesce(energy, m_energy) END AS energy,
         coalesce(loudness, m_loudness) AS loudness,
         CASE WHEN coalesce(speechiness, m_speechiness) < 0 THEN 0.0 WHEN coalesce(speechiness, m_speechiness) > 1 THEN 1.0 ELSE coalesce(speechiness, m_speechiness) END AS speechiness,
         CASE WHEN coalesce(acousticness, m_acousticness) < 0 THEN 0.0 WHEN coalesce(acousticness, m_acousticness) > 1 THEN 1.0 ELSE coalesce(acousticness, m_acousticness) END AS acousticness,
         CASE WHEN coalesce(instrumentalness, m_instrumentalness) < 0 THEN 0.0 WHEN coalesce(instrumentalness, m_instrumentalness) > 1 THEN 1.0 ELSE coalesce(instrumentalness, m_instrumentalness) END AS instrumentalness,
         CASE WHEN coalesce(liveness, m_liveness) < 0 THEN 0.0 WHEN coalesce(liveness, m_liveness) > 1 THEN 1.0 ELSE coalesce(liveness, m_liveness) END AS liveness,
         CASE WHEN coalesce(valence, m_valence) < 0 THEN 0.0 WHEN coalesce(valence, m_valence) > 1 THEN 1.0 ELSE coalesce(valence, m_valence) END AS valence,
         coalesce(tempo, m_tempo) AS tempo,
         coalesce(duration_ms, m_duration_ms) AS duration_ms,
         key,
         mode
  FROM firsts CROSS JOIN medians),
req AS (
  SELECT query_id, coalesce(n, 10) AS n,
         lower(regexp_replace(name, '^[\x09-\x0d\x1c-\x20\x85\p{Z}]+|[\x09-\x0d\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS q,
         coalesce(length(artist) > 0, false) AS af,
         CASE WHEN length(artist) > 0 THEN lower(regexp_replace(artist, '^[\x09-\x0d\x1c-\x20\x85\p{Z}]+|[\x09-\x0d\x1c-\x20\x85\p{Z}]+$', '', 'g')) ELSE '' END AS qa
  FROM seed_requests WHERE name IS NOT NULL),
m AS (SELECT r.query_id, c.row_no, c.track_id FROM req r JOIN catalog c
      ON lower(c.track_name) = r.q AND (NOT r.af OR lower(c.track_artist) = r.qa))
SELECT query_id, count(*) AS n_matches, list(track_id ORDER BY row_no)[1:3] AS first_track_ids
FROM m GROUP BY query_id HAVING count(*) > 1
