-- Distinct (tconst, genre) pairs over every clean line.
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), items AS (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM clean WHERE genres IS NOT NULL
)
SELECT DISTINCT tconst, genre FROM items
