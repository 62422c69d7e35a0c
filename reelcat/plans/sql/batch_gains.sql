-- Rows each catalogue table gains per batch when the snapshot (batch 0) and the delta batches
-- are applied in order: a key counts toward the earliest accepted batch that holds it.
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
, first_contents AS (
  SELECT min(batch_no) AS b FROM accepted_lines GROUP BY tconst
), first_titles AS (
  SELECT min(batch_no) AS b FROM accepted_lines
  GROUP BY tconst, title, coalesce(types, 'None'), coalesce(region, 'None'), coalesce(language, 'None')
), first_persons AS (
  SELECT min(batch_no) AS b FROM accepted_lines WHERE nconst IS NOT NULL GROUP BY nconst
), first_credits AS (
  SELECT min(batch_no) AS b FROM accepted_lines WHERE nconst IS NOT NULL GROUP BY tconst, nconst
), genre_lines AS (
  SELECT batch_no, tconst, unnest(string_split(genres, ',')) AS genre FROM accepted_lines WHERE genres IS NOT NULL
), first_genres AS (
  SELECT min(batch_no) AS b FROM genre_lines GROUP BY genre
), first_content_genre AS (
  SELECT min(batch_no) AS b FROM genre_lines GROUP BY tconst, genre
), declared_lines AS (
  SELECT batch_no, nconst, unnest(string_split(primary_professions, ',')) AS name FROM accepted_lines
  WHERE primary_professions IS NOT NULL
), first_professions AS (
  SELECT min(batch_no) AS b FROM (SELECT batch_no, name FROM declared_lines
                                  UNION ALL SELECT batch_no, category FROM accepted_lines WHERE category IS NOT NULL)
  GROUP BY name
), first_person_profession AS (
  SELECT min(batch_no) AS b FROM declared_lines WHERE nconst IS NOT NULL GROUP BY nconst, name
), gains AS (
  SELECT 'contents' AS t, b FROM first_contents UNION ALL SELECT 'genres', b FROM first_genres
  UNION ALL SELECT 'content_genre', b FROM first_content_genre UNION ALL SELECT 'titles', b FROM first_titles
  UNION ALL SELECT 'professions', b FROM first_professions UNION ALL SELECT 'persons', b FROM first_persons
  UNION ALL SELECT 'person_profession', b FROM first_person_profession
  UNION ALL SELECT 'person_content', b FROM first_credits
), batches AS (
  SELECT DISTINCT batch_no FROM lines
)
SELECT CAST(x.batch_no AS INTEGER) AS batch_no,
       x.batch_no NOT IN (SELECT batch_no FROM violations) AS accepted,
       CAST(count(*) FILTER (WHERE t = 'contents') AS BIGINT) AS new_contents,
       CAST(count(*) FILTER (WHERE t = 'genres') AS BIGINT) AS new_genres,
       CAST(count(*) FILTER (WHERE t = 'content_genre') AS BIGINT) AS new_content_genre,
       CAST(count(*) FILTER (WHERE t = 'titles') AS BIGINT) AS new_titles,
       CAST(count(*) FILTER (WHERE t = 'professions') AS BIGINT) AS new_professions,
       CAST(count(*) FILTER (WHERE t = 'persons') AS BIGINT) AS new_persons,
       CAST(count(*) FILTER (WHERE t = 'person_profession') AS BIGINT) AS new_person_profession,
       CAST(count(*) FILTER (WHERE t = 'person_content') AS BIGINT) AS new_person_content
FROM batches x LEFT JOIN gains g ON g.b = x.batch_no
GROUP BY x.batch_no
