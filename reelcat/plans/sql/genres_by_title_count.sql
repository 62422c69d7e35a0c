-- Every genre with the number of titles linked to it, most common first.
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), items AS (
  SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM clean WHERE genres IS NOT NULL
), pairs AS (
  SELECT DISTINCT tconst, genre FROM items
), per_genre AS (
  SELECT genre, count(*) AS title_count FROM pairs GROUP BY genre
)
SELECT CAST(row_number() OVER (ORDER BY title_count DESC, genre) AS INTEGER) AS rank, genre, title_count
FROM per_genre
