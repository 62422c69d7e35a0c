-- One row per title from its last clean line, numbers parsed (the contents table without ids).
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), last AS (
  SELECT tconst, arg_max_null({'type': title_type, 'primary_title': primary_title, 'original_title': original_title,
                               'runtime': runtime_minutes, 'rating': avg_rating, 'votes': num_votes}, src_pos) AS r
  FROM clean GROUP BY tconst
)
SELECT tconst, r.type AS type, r.primary_title AS primary_title, r.original_title AS original_title,
       CASE WHEN regexp_matches(r.runtime, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r.runtime) AS INTEGER) END
         AS runtime_minutes,
       CASE WHEN regexp_matches(r.rating, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN TRY_CAST(trim(r.rating) AS DOUBLE) END AS average_rating,
       CASE WHEN regexp_matches(r.votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r.votes) AS INTEGER) END AS num_votes
FROM last
