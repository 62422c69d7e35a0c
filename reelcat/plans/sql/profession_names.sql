-- Declared professions plus every credit role of the clean lines (the professions table without ids).
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), items AS (
  SELECT unnest(string_split(primary_professions, ',')) AS name FROM clean WHERE primary_professions IS NOT NULL
  UNION ALL
  SELECT category FROM clean WHERE category IS NOT NULL
)
SELECT DISTINCT name FROM items
