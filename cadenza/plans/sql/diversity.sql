-- Distinct artists and genres of each request's similar-tracks list and their shares.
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
scaler AS (
  SELECT avg(danceability) AS mean_danceability, stddev_pop(danceability) AS sd_danceability,
         avg(energy) AS mean_energy, stddev_pop(energy) AS sd_energy,
         avg(loudness) AS mean_loudness, stddev_pop(loudness) AS sd_loudness,
         avg(speechiness) AS mean_speechiness, stddev_pop(speechiness) AS sd_speechiness,
         avg(acousticness) AS mean_acousticness, stddev_pop(acousticness) AS sd_acousticness,
         avg(instrumentalness) AS mean_instrumentalness, stddev_pop(instrumentalness) AS sd_instrumentalness,
         avg(liveness) AS mean_liveness, stddev_pop(liveness) AS sd_liveness,
         avg(valence) AS mean_valence, stddev_pop(valence) AS sd_valence,
         avg(tempo) AS mean_tempo, stddev_pop(tempo) AS sd_tempo,
         avg(duration_ms) AS mean_duration_ms, stddev_pop(duration_ms) AS sd_duration_ms
  FROM catalog),
scaled AS (
  SELECT catalog.*,
         CASE WHEN sd_danceability = 0 THEN 0.0 ELSE (danceability - mean_danceability) / sd_danceability END AS z_danceability,
         CASE WHEN sd_energy = 0 THEN 0.0 ELSE (energy - mean_energy) / sd_energy END AS z_energy,
         CASE WHEN sd_loudness = 0 THEN 0.0 ELSE (loudness - mean_loudness) / sd_loudness END AS z_loudness,
         CASE WHEN sd_speechiness = 0 THEN 0.0 ELSE (speechiness - mean_speechiness) / sd_speechiness END AS z_speechiness,
         CASE WHEN sd_acousticness = 0 THEN 0.0 ELSE (acousticness - mean_acousticness) / sd_acousticness END AS z_acousticness,
         CASE WHEN sd_instrumentalness = 0 THEN 0.0 ELSE (instrumentalness - mean_instrumentalness) / sd_instrumentalness END AS z_instrumentalness,
         CASE WHEN sd_liveness = 0 THEN 0.0 ELSE (liveness - mean_liveness) / sd_liveness END AS z_liveness,
         CASE WHEN sd_valence = 0 THEN 0.0 ELSE (valence - mean_valence) / sd_valence END AS z_valence,
         CASE WHEN sd_tempo = 0 THEN 0.0 ELSE (tempo - mean_tempo) / sd_tempo END AS z_tempo,
         CASE WHEN sd_duration_ms = 0 THEN 0.0 ELSE (duration_ms - mean_duration_ms) / sd_duration_ms END AS z_duration_ms
  FROM catalog CROSS JOIN scaler),
req AS (
  SELECT query_id, coalesce(n, 10) AS n,
         lower(regexp_replace(name, '^[\x09-\x0d\x1c-\x20\x85\p{Z}]+|[\x09-\x0d\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS q,
         coalesce(length(artist) > 0, false) AS af,
         CASE WHEN length(artist) > 0 THEN lower(regexp_replace(artist, '^[\x09-\x0d\x1c-\x20\x85\p{Z}]+|[\x09-\x0d\x1c-\x20\x85\p{Z}]+$', '', 'g')) ELSE '' END AS qa
  FROM seed_requests WHERE name IS NOT NULL),
exact AS (
  SELECT r.query_id, min(c.row_no) AS row_no
  FROM req r JOIN catalog c
    ON lower(c.track_name) = r.q AND (NOT r.af OR lower(c.track_artist) = r.qa)
  GROUP BY r.query_id),
partial AS (
  SELECT r.query_id, min(c.row_no) AS row_no
  FROM req r JOIN catalog c
    ON contains(lower(c.track_name), r.q) AND (NOT r.af OR contains(lower(c.track_artist), r.qa))
  WHERE r.query_id NOT IN (SELECT query_id FROM exact)
  GROUP BY r.query_id),
seed AS (
  SELECT query_id, row_no, 'exact' AS match_kind FROM exact
  UNION ALL SELECT query_id, row_no, 'partial' AS match_kind FROM partial),
vec AS (
  SELECT *, sqrt(z_danceability * z_danceability + z_energy * z_energy + z_loudness * z_loudness + z_speechiness * z_speechiness + z_acousticness * z_acousticness + z_instrumentalness * z_instrumentalness + z_liveness * z_liveness + z_valence * z_valence + z_tempo * z_tempo + z_duration_ms * z_duration_ms) AS nz FROM (SELECT track_id, row_no, track_name, track_artist, playlist_genre, track_popularity, z_danceability, z_energy, z_loudness, z_speechiness, z_acousticness, z_instrumentalness, z_liveness, z_valence, z_tempo, z_duration_ms FROM scaled)),
pairs AS (
  SELECT r.query_id, r.n, c.track_id, c.row_no, c.track_name, c.track_artist, c.playlist_genre,
         c.track_popularity, CASE WHEN s.nz = 0 OR c.nz = 0 THEN 0.0 ELSE (s.z_danceability * c.z_danceability + s.z_energy * c.z_energy + s.z_loudness * c.z_loudness + s.z_speechiness * c.z_speechiness + s.z_acousticness * c.z_acousticness + s.z_instrumentalness * c.z_instrumentalness + s.z_liveness * c.z_liveness + s.z_valence * c.z_valence + s.z_tempo * c.z_tempo + s.z_duration_ms * c.z_duration_ms) / (s.nz * c.nz) END AS score
  FROM seed sd JOIN req r USING (query_id)
  JOIN vec s ON s.row_no = sd.row_no
  JOIN vec c ON c.track_id <> s.track_id
  WHERE r.n > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, row_no) AS rank FROM pairs),
lists AS (
  SELECT query_id, rank, track_id, track_name, track_artist, playlist_genre, track_popularity,
         round_even(score, 4) + 0.0 AS similarity_score FROM ranked WHERE rank <= n),
sgenre AS (
  SELECT s.query_id, coalesce(f.genre, 'unknown') AS seed_genre FROM seed_requests s
  LEFT JOIN (SELECT lower(track_name) AS lname, arg_min(playlist_genre, row_no) AS genre FROM catalog GROUP BY 1) f
    ON f.lname = lower(s.name)),
agg AS (SELECT query_id, count(*) AS len, count(DISTINCT track_artist) AS ua, count(DISTINCT playlist_genre) AS ug FROM lists GROUP BY query_id)
SELECT s.query_id, coalesce(ua, 0) AS unique_artists, coalesce(ug, 0) AS unique_genres,
       coalesce(round_even(CAST(ua AS DECIMAL(38, 10)) / len, 4), 0) + 0.0 AS artist_diversity,
       coalesce(round_even(CAST(ug AS DECIMAL(38, 10)) / len, 4), 0) + 0.0 AS genre_diversity
FROM seed_requests s LEFT JOIN agg USING (query_id)
