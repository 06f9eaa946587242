-- Last liked position of users with two or more is held out; the rest train.
WITH likes AS (
  SELECT DISTINCT ON (user_id, pos) user_id, pos, name FROM liked_songs
  WHERE user_id IS NOT NULL AND pos IS NOT NULL),
sized AS (
  SELECT *, max(pos) OVER (PARTITION BY user_id) AS last, count(*) OVER (PARTITION BY user_id) AS k FROM likes)
SELECT user_id, pos, name, CASE WHEN pos = last THEN 'heldout' ELSE 'train' END AS role FROM sized WHERE k >= 2
