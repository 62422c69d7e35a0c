-- Versions of each title's facts, batch by batch, without lines that repeat an earlier batch's.
WITH lines AS (
  SELECT 0 AS batch_no, src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N')
  FROM title_feed WHERE starts_with(tconst, 'tt')
  UNION ALL BY NAME
  SELECT batch_no, src_pos, nullif(COLUMNS(* EXCLUDE (src_pos, batch_no, arrived_at)), '\N')
  FROM feed_updates WHERE starts_with(tconst, 'tt')
), new_lines AS (
  SELECT l.* FROM lines l
  QUALIFY min(batch_no) OVER (PARTITION BY to_json(struct_pack(
    ordering_x, title, region, language, types, attributes, is_original_title, tconst, title_type, primary_title,
    original_title, runtime_minutes, genres, avg_rating, num_votes, directors, writers, ordering_y, nconst, category,
    job, characters, primary_name, birth_year, death_year, primary_professions, known_for_titles))) = batch_no
), last AS (
  SELECT * FROM new_lines QUALIFY row_number() OVER (PARTITION BY tconst, batch_no ORDER BY src_pos DESC) = 1
), facts AS (
  SELECT tconst, batch_no, title_type AS type, primary_title, original_title,
         CASE WHEN regexp_matches(runtime_minutes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(runtime_minutes) AS INTEGER) END AS runtime_minutes,
         CASE WHEN regexp_matches(avg_rating, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(avg_rating) AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_matches(num_votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(num_votes) AS INTEGER) END AS num_votes
  FROM last
), starts AS (
  SELECT * FROM facts
  WINDOW w AS (PARTITION BY tconst ORDER BY batch_no)
  QUALIFY row_number() OVER w = 1
    OR type IS DISTINCT FROM lag(type) OVER w OR primary_title IS DISTINCT FROM lag(primary_title) OVER w
    OR original_title IS DISTINCT FROM lag(original_title) OVER w OR runtime_minutes IS DISTINCT FROM lag(runtime_minutes) OVER w
    OR average_rating IS DISTINCT FROM lag(average_rating) OVER w OR num_votes IS DISTINCT FROM lag(num_votes) OVER w
)
SELECT tconst, CAST(row_number() OVER w AS INTEGER) AS version, batch_no AS from_batch,
       lead(batch_no) OVER w AS replaced_in, type, primary_title, original_title, runtime_minutes, average_rating, num_votes
FROM starts WINDOW w AS (PARTITION BY tconst ORDER BY batch_no)
