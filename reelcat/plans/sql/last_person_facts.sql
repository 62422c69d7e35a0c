-- One row per person id from its last clean line, years parsed (the persons table without ids).
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), last AS (
  SELECT nconst, arg_max_null({'name': primary_name, 'born': birth_year, 'died': death_year}, src_pos) AS r
  FROM clean WHERE nconst IS NOT NULL GROUP BY nconst
)
SELECT nconst, r.name AS name,
       CASE WHEN regexp_matches(r.born, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r.born) AS INTEGER) END AS birth_year,
       CASE WHEN regexp_matches(r.died, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r.died) AS INTEGER) END AS death_year
FROM last
