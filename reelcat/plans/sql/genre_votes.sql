-- Votes per genre over the raw snapshot: each (genre, title) pair counts its first line's votes once.
WITH f AS (
  SELECT tconst, nullif(genres, '\N') AS genres, nullif(num_votes, '\N') AS num_votes, src_pos FROM title_feed
), pairs AS (
  SELECT unnest(string_split(genres, ',')) AS genre, tconst, src_pos,
         CASE WHEN regexp_matches(num_votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(num_votes) AS INTEGER) END AS votes
  FROM f WHERE genres IS NOT NULL
), per_title AS (
  SELECT genre, tconst, arg_min_null(votes, src_pos) AS votes FROM pairs GROUP BY genre, tconst
)
SELECT genre, CAST(sum(votes) AS BIGINT) AS num_votes FROM per_title GROUP BY genre
