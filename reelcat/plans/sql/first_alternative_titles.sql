-- One row per alternative-title key from its first clean line; NULL and None are one key part
-- in types, region and language (the titles table without ids).
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), first AS (
  SELECT tconst, title AS name,
         arg_min_null({'type': types, 'region': region, 'language': language, 'attributes': attributes,
                       'flag': is_original_title}, src_pos) AS r
  FROM clean GROUP BY tconst, title, coalesce(types, 'None'), coalesce(region, 'None'), coalesce(language, 'None')
)
SELECT tconst, name, r.type AS type, r.region AS region, r.language AS language, r.attributes AS attributes,
       coalesce(CASE WHEN regexp_matches(r.flag, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                     THEN TRY_CAST(trim(r.flag) AS DOUBLE) END = 1, false) AS is_original_title
FROM first
