-- One credit per (tconst, nconst) from the pair's last clean line.
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), last AS (
  SELECT tconst, nconst,
         arg_max_null({'profession': category, 'job': job, 'chars': characters, 'kft': known_for_titles}, src_pos) AS r
  FROM clean GROUP BY tconst, nconst
)
SELECT tconst, nconst, r.profession AS profession, r.job AS person_job,
       CASE WHEN r.chars IS NULL THEN NULL
            WHEN length(r.chars) > 4 THEN string_split(r.chars[3:length(r.chars) - 2], '","')
            ELSE [''] END AS characters,
       coalesce(list_contains(string_split(r.kft, ','), tconst), false) AS is_known_for
FROM last
