-- Distinct (nconst, profession) pairs from declared professions over every clean line.
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), items AS (
  SELECT nconst, unnest(string_split(primary_professions, ',')) AS profession
  FROM clean WHERE nconst IS NOT NULL AND primary_professions IS NOT NULL
)
SELECT DISTINCT nconst, profession FROM items
