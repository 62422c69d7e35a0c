-- The five answers after the snapshot and every accepted delta batch (a stored key keeps its
-- first batch's values), with the votes mart rebuilt over the snapshot and every delta file.
WITH lines AS (
  SELECT 0 AS batch_no, src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N')
  FROM title_feed WHERE starts_with(tconst, 'tt')
  UNION ALL BY NAME
  SELECT batch_no, src_pos, nullif(COLUMNS(* EXCLUDE (src_pos, batch_no, arrived_at)), '\N')
  FROM feed_updates WHERE starts_with(tconst, 'tt')
), contents AS (
  SELECT batch_no, tconst,
         arg_max_null({'type': title_type, 'title': primary_title, 'runtime': runtime_minutes,
                       'rating': avg_rating, 'votes': num_votes}, src_pos) AS r
  FROM lines GROUP BY batch_no, tconst
), titles AS (
  SELECT batch_no, arg_min_null({'name': title, 'type': types, 'region': region, 'language': language}, src_pos) AS r
  FROM lines
  GROUP BY batch_no, tconst, title, coalesce(types, 'None'), coalesce(region, 'None'), coalesce(language, 'None')
), persons AS (
  SELECT batch_no, nconst, arg_max_null({'name': primary_name, 'born': birth_year, 'died': death_year}, src_pos) AS r
  FROM lines WHERE nconst IS NOT NULL GROUP BY batch_no, nconst
), credits AS (
  SELECT batch_no, arg_max_null(category, src_pos) AS profession FROM lines GROUP BY batch_no, tconst, nconst
), genre_items AS (
  SELECT batch_no, unnest(string_split(genres, ',')) AS name FROM lines WHERE genres IS NOT NULL
), genres AS (
  SELECT DISTINCT batch_no, name FROM genre_items
), profession_items AS (
  SELECT batch_no, unnest(string_split(primary_professions, ',')) AS name FROM lines
  WHERE primary_professions IS NOT NULL
  UNION ALL
  SELECT batch_no, category FROM lines WHERE category IS NOT NULL
), professions AS (
  SELECT DISTINCT batch_no, name FROM profession_items
), counts AS (
  SELECT batch_no, 'contents.type:not_null' AS rule, count(*) FILTER (WHERE r.type IS NULL) AS violations
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'contents.primary_title:not_null', count(*) FILTER (WHERE r.title IS NULL)
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'contents.num_votes:not_null', count(*) FILTER (WHERE r.votes IS NULL)
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'contents.tconst:max_length', count(*) FILTER (WHERE length(tconst) > 128)
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'contents.type:max_length', count(*) FILTER (WHERE length(r.type) > 128)
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'contents.runtime_minutes:cast', count(*) FILTER (WHERE r.runtime IS NOT NULL AND
    (NOT regexp_matches(r.runtime, '^\s*[+-]?[0-9]+\s*$') OR TRY_CAST(trim(r.runtime) AS INTEGER) IS NULL))
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'contents.num_votes:cast', count(*) FILTER (WHERE r.votes IS NOT NULL AND
    (NOT regexp_matches(r.votes, '^\s*[+-]?[0-9]+\s*$') OR TRY_CAST(trim(r.votes) AS INTEGER) IS NULL))
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'contents.average_rating:cast', count(*) FILTER (WHERE r.rating IS NOT NULL AND
    NOT regexp_matches(r.rating, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'))
  FROM contents GROUP BY batch_no
  UNION ALL SELECT batch_no, 'titles.name:not_null', count(*) FILTER (WHERE r.name IS NULL) FROM titles GROUP BY batch_no
  UNION ALL SELECT batch_no, 'titles.type:max_length', count(*) FILTER (WHERE length(r.type) > 128)
  FROM titles GROUP BY batch_no
  UNION ALL SELECT batch_no, 'titles.region:max_length', count(*) FILTER (WHERE length(r.region) > 10)
  FROM titles GROUP BY batch_no
  UNION ALL SELECT batch_no, 'titles.language:max_length', count(*) FILTER (WHERE length(r.language) > 10)
  FROM titles GROUP BY batch_no
  UNION ALL SELECT batch_no, 'persons.name:not_null', count(*) FILTER (WHERE r.name IS NULL)
  FROM persons GROUP BY batch_no
  UNION ALL SELECT batch_no, 'persons.nconst:max_length', count(*) FILTER (WHERE length(nconst) > 128)
  FROM persons GROUP BY batch_no
  UNION ALL SELECT batch_no, 'persons.name:max_length', count(*) FILTER (WHERE length(r.name) > 128)
  FROM persons GROUP BY batch_no
  UNION ALL SELECT batch_no, 'persons.birth_year:cast', count(*) FILTER (WHERE r.born IS NOT NULL AND
    (NOT regexp_matches(r.born, '^\s*[+-]?[0-9]+\s*$') OR TRY_CAST(trim(r.born) AS INTEGER) IS NULL))
  FROM persons GROUP BY batch_no
  UNION ALL SELECT batch_no, 'persons.death_year:cast', count(*) FILTER (WHERE r.died IS NOT NULL AND
    (NOT regexp_matches(r.died, '^\s*[+-]?[0-9]+\s*$') OR TRY_CAST(trim(r.died) AS INTEGER) IS NULL))
  FROM persons GROUP BY batch_no
  UNION ALL SELECT batch_no, 'person_content.person_profession_id:not_null',
    count(*) FILTER (WHERE profession IS NULL) FROM credits GROUP BY batch_no
  UNION ALL SELECT batch_no, 'genres.name:max_length', count(*) FILTER (WHERE length(name) > 128)
  FROM genres GROUP BY batch_no
  UNION ALL SELECT batch_no, 'professions.name:max_length', count(*) FILTER (WHERE length(name) > 128)
  FROM professions GROUP BY batch_no
), violations AS (
  SELECT CAST(batch_no AS INTEGER) AS batch_no, rule, CAST(violations AS BIGINT) AS violations
  FROM counts WHERE violations > 0
), accepted_lines AS (
  SELECT * FROM lines WHERE batch_no NOT IN (SELECT batch_no FROM violations)
)
, r_batch_titles AS (
  SELECT batch_no, tconst,
         arg_max_null({'type': title_type, 'title': primary_title, 'rating': avg_rating, 'votes': num_votes}, src_pos) AS r
  FROM accepted_lines GROUP BY batch_no, tconst
), r_titles AS (
  SELECT tconst, arg_min_null(r, batch_no) AS r FROM r_batch_titles GROUP BY tconst
), r_contents AS (
  SELECT tconst, r.type AS type, r.title AS primary_title,
         CASE WHEN regexp_matches(r.rating, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(r.rating) AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_matches(r.votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r.votes) AS INTEGER) END AS num_votes
  FROM r_titles
), r_batch_persons AS (
  SELECT batch_no, nconst, arg_max_null(primary_name, src_pos) AS name
  FROM accepted_lines WHERE nconst IS NOT NULL GROUP BY batch_no, nconst
), r_persons AS (
  SELECT nconst, arg_min_null(name, batch_no) AS name FROM r_batch_persons GROUP BY nconst
), r_batch_credits AS (
  SELECT batch_no, tconst, nconst, arg_max_null(category, src_pos) AS profession
  FROM accepted_lines WHERE nconst IS NOT NULL GROUP BY batch_no, tconst, nconst
), r_credits AS (
  SELECT tconst, nconst, arg_min_null(profession, batch_no) AS profession FROM r_batch_credits GROUP BY tconst, nconst
), acting AS (
  SELECT nconst,
         CASE WHEN count(average_rating) = 0 THEN NULL
              ELSE CAST(sum(CAST(average_rating AS DECIMAL(24, 10))) AS DOUBLE) / count(average_rating) END AS v
  FROM r_credits JOIN r_contents USING (tconst) WHERE profession IN ('actor', 'actress') GROUP BY nconst
), worst AS (
  SELECT row_number() OVER (ORDER BY v ASC NULLS LAST, nconst) AS rank, p.name AS label, v
  FROM acting JOIN r_persons p USING (nconst) QUALIFY rank <= 10
), directing AS (
  SELECT nconst, count(*) AS v FROM r_credits JOIN r_contents USING (tconst)
  WHERE profession = 'director' AND type = 'movie' GROUP BY nconst
), directors AS (
  SELECT row_number() OVER (ORDER BY v DESC, nconst) AS rank, p.name AS label, v
  FROM directing JOIN r_persons p USING (nconst) QUALIFY rank <= 10
), genre_pairs AS (
  SELECT DISTINCT tconst, genre FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM accepted_lines
                                      WHERE genres IS NOT NULL)
), by_titles AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, genre) AS rank, genre AS label, count(*) AS v
  FROM genre_pairs GROUP BY genre
), raw AS (
  SELECT tconst, nullif(genres, '\N') AS genres, nullif(num_votes, '\N') AS num_votes, src_pos FROM title_feed
  UNION ALL
  SELECT tconst, nullif(genres, '\N'), nullif(num_votes, '\N'), src_pos FROM feed_updates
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
  FROM r_contents WHERE type = 'movie' AND num_votes > 50000 QUALIFY rank <= 250
), answers AS (
  SELECT 'worst_actors' AS endpoint, rank, label, CAST(v AS DOUBLE) AS v FROM worst
  UNION ALL SELECT 'top_directors', rank, label, CAST(v AS DOUBLE) FROM directors
  UNION ALL SELECT 'genres_by_title_count', rank, label, CAST(v AS DOUBLE) FROM by_titles
  UNION ALL SELECT 'genres_by_votes', rank, label, CAST(v AS DOUBLE) FROM by_votes
  UNION ALL SELECT 'top_movies', rank, label, CAST(v AS DOUBLE) FROM movies
)
SELECT endpoint, CAST(min(rank) AS INTEGER) AS position, label, arg_max_null(v, rank) AS value
FROM answers GROUP BY endpoint, label
