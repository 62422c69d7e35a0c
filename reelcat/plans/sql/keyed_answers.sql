-- The five answers as label-to-value entries: per (endpoint, label) the smallest rank and
-- the value of the largest rank, as a double.
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), last_titles AS (
  SELECT tconst, arg_max_null({'type': title_type, 'title': primary_title, 'rating': avg_rating, 'votes': num_votes},
                              src_pos) AS r
  FROM clean GROUP BY tconst
), contents AS (
  SELECT tconst, r.type AS type, r.title AS primary_title,
         CASE WHEN regexp_matches(r.rating, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(r.rating) AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_matches(r.votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r.votes) AS INTEGER) END AS num_votes
  FROM last_titles
), persons AS (
  SELECT nconst, arg_max_null(primary_name, src_pos) AS name FROM clean WHERE nconst IS NOT NULL GROUP BY nconst
), credits AS (
  SELECT tconst, nconst, arg_max_null(category, src_pos) AS profession
  FROM clean WHERE nconst IS NOT NULL GROUP BY tconst, nconst
), acting AS (
  SELECT nconst,
         CASE WHEN count(average_rating) = 0 THEN NULL
              ELSE CAST(sum(CAST(average_rating AS DECIMAL(24, 10))) AS DOUBLE) / count(average_rating) END AS v
  FROM credits JOIN contents USING (tconst) WHERE profession IN ('actor', 'actress') GROUP BY nconst
), worst AS (
  SELECT row_number() OVER (ORDER BY v ASC NULLS LAST, nconst) AS rank, p.name AS label, v
  FROM acting JOIN persons p USING (nconst) QUALIFY rank <= 10
), directing AS (
  SELECT nconst, count(*) AS v FROM credits JOIN contents USING (tconst)
  WHERE profession = 'director' AND type = 'movie' GROUP BY nconst
), directors AS (
  SELECT row_number() OVER (ORDER BY v DESC, nconst) AS rank, p.name AS label, v
  FROM directing JOIN persons p USING (nconst) QUALIFY rank <= 10
), genre_pairs AS (
  SELECT DISTINCT tconst, genre FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM clean
                                      WHERE genres IS NOT NULL)
), by_titles AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, genre) AS rank, genre AS label, count(*) AS v
  FROM genre_pairs GROUP BY genre
), raw AS (
  SELECT tconst, nullif(genres, '\N') AS genres, nullif(num_votes, '\N') AS num_votes, src_pos FROM title_feed
), vote_pairs AS (
  SELECT unnest(string_split(genres, ',')) AS genre, tconst, src_pos,
         CASE WHEN regexp_matches(num_votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(num_votes) AS INTEGER) END AS votes
  FROM raw WHERE genres IS NOT NULL
), per_title AS (
  SELECT genre, tconst, arg_min_null(votes, src_pos) AS votes FROM vote_pairs GROUP BY genre, tconst
), mart AS (
  SELECT genre, CAST(sum(votes) AS BIGINT) AS v FROM per_title GROUP BY genre
), by_votes AS (
  SELECT row_number() OVER (ORDER BY v DESC NULLS FIRST, genre) AS rank, genre AS label, v FROM mart
), movies AS (
  SELECT row_number() OVER (ORDER BY average_rating DESC NULLS FIRST, tconst) AS rank, primary_title AS label,
         average_rating AS v
  FROM contents WHERE type = 'movie' AND num_votes > 50000 QUALIFY rank <= 250
), answers AS (
  SELECT 'worst_actors' AS endpoint, rank, label, CAST(v AS DOUBLE) AS v FROM worst
  UNION ALL SELECT 'top_directors', rank, label, CAST(v AS DOUBLE) FROM directors
  UNION ALL SELECT 'genres_by_title_count', rank, label, CAST(v AS DOUBLE) FROM by_titles
  UNION ALL SELECT 'genres_by_votes', rank, label, CAST(v AS DOUBLE) FROM by_votes
  UNION ALL SELECT 'top_movies', rank, label, CAST(v AS DOUBLE) FROM movies
)
SELECT endpoint, CAST(min(rank) AS INTEGER) AS position, label, arg_max_null(v, rank) AS value
FROM answers GROUP BY endpoint, label
