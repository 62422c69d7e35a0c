-- What each batch adds to the votes-per-genre mart: a title counts in the first batch that holds it under the genre.
WITH lines AS (
  SELECT 0 AS batch_no, src_pos, tconst, genres, num_votes FROM title_feed
  UNION ALL
  SELECT batch_no, src_pos, tconst, genres, num_votes FROM feed_updates
), pairs AS (
  SELECT batch_no, src_pos, nullif(tconst, '\N') AS tconst, unnest(string_split(genres, ',')) AS genre,
         CASE WHEN regexp_matches(num_votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(num_votes) AS INTEGER) END AS votes
  FROM lines WHERE genres <> '\N'
), counted AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY genre, tconst ORDER BY batch_no, src_pos) = 1
), changes AS (
  SELECT batch_no, genre, count(*) AS new_titles, sum(votes) AS votes FROM counted GROUP BY batch_no, genre
)
SELECT batch_no, genre, new_titles, CAST(sum(votes) OVER (PARTITION BY genre ORDER BY batch_no) AS BIGINT) AS num_votes
FROM changes
