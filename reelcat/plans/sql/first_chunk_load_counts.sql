-- Rows written per catalogue table by a one-batch load of the first 100,000 snapshot lines
-- in file order (cut before any filter); all 0 if they fail validation.
WITH lines AS (
  SELECT 0 AS batch_no, src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N')
  FROM (SELECT * FROM title_feed ORDER BY src_pos LIMIT 100000) WHERE starts_with(tconst, 'tt')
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
, b0 AS (
  SELECT * FROM lines WHERE batch_no = 0
), genre_pairs AS (
  SELECT DISTINCT tconst, genre FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM b0
                                      WHERE genres IS NOT NULL)
), declared AS (
  SELECT DISTINCT nconst, profession FROM (SELECT nconst, unnest(string_split(primary_professions, ',')) AS profession
                                           FROM b0 WHERE nconst IS NOT NULL AND primary_professions IS NOT NULL)
), vocabulary AS (
  SELECT DISTINCT name FROM (SELECT unnest(string_split(primary_professions, ',')) AS name FROM b0
                             WHERE primary_professions IS NOT NULL
                             UNION ALL SELECT category FROM b0 WHERE category IS NOT NULL)
), table_sizes AS (
  SELECT 'contents' AS table_name, count(DISTINCT tconst) AS n FROM b0
  UNION ALL SELECT 'genres', count(DISTINCT genre) FROM genre_pairs
  UNION ALL SELECT 'content_genre', count(*) FROM genre_pairs
  UNION ALL SELECT 'titles', count(*) FROM (SELECT DISTINCT tconst, title, coalesce(types, 'None'),
                                            coalesce(region, 'None'), coalesce(language, 'None') FROM b0)
  UNION ALL SELECT 'professions', count(*) FROM vocabulary
  UNION ALL SELECT 'persons', count(DISTINCT nconst) FROM b0
  UNION ALL SELECT 'person_profession', count(*) FROM declared
  UNION ALL SELECT 'person_content', count(*) FROM (SELECT DISTINCT tconst, nconst FROM b0 WHERE nconst IS NOT NULL)
)
SELECT table_name,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM violations WHERE batch_no = 0) THEN 0 ELSE n END AS BIGINT) AS row_count
FROM table_sizes
