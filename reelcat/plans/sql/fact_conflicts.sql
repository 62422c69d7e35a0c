-- Facts of titles and persons with more than one value, NULL included.
WITH lines AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), facts AS (
  SELECT src_pos, tconst AS id, unnest([
    {'fact': 'title_type', 'value': title_type}, {'fact': 'primary_title', 'value': primary_title},
    {'fact': 'original_title', 'value': original_title}, {'fact': 'runtime_minutes', 'value': runtime_minutes},
    {'fact': 'genres', 'value': genres}, {'fact': 'avg_rating', 'value': avg_rating},
    {'fact': 'num_votes', 'value': num_votes}]) AS f
  FROM lines
  UNION ALL
  SELECT src_pos, nconst, unnest([
    {'fact': 'primary_name', 'value': primary_name}, {'fact': 'birth_year', 'value': birth_year},
    {'fact': 'death_year', 'value': death_year}, {'fact': 'primary_professions', 'value': primary_professions},
    {'fact': 'known_for_titles', 'value': known_for_titles}])
  FROM lines WHERE nconst IS NOT NULL
)
SELECT id, f.fact AS fact, count(DISTINCT f.value) + max(CASE WHEN f.value IS NULL THEN 1 ELSE 0 END) AS variants,
       arg_min_null(f.value, src_pos) AS first_value, arg_max_null(f.value, src_pos) AS last_value
FROM facts GROUP BY id, f.fact HAVING variants > 1
