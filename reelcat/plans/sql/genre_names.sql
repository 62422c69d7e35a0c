-- Every distinct genre item of the clean lines (the genres table without ids).
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), items AS (
  SELECT unnest(string_split(genres, ',')) AS name FROM clean WHERE genres IS NOT NULL
)
SELECT DISTINCT name FROM items
