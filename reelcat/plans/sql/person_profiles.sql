-- One profile per person: dates, professions, credits with title and rating, and the mean rating.
WITH lines AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), titles AS (
  SELECT tconst, arg_max_null({'name': primary_title, 'rating': TRY_CAST(avg_rating AS DOUBLE)}, src_pos) AS t
  FROM lines GROUP BY tconst
), credits AS (
  SELECT nconst, tconst, arg_max_null({'role': category, 'characters': characters, 'known': known_for_titles}, src_pos) AS c
  FROM lines WHERE nconst IS NOT NULL GROUP BY nconst, tconst
), careers AS (
  SELECT nconst, avg(t.rating) AS mean_rating, list({
           'tconst': tconst, 'primary_title': t.name, 'profession': c.role,
           'characters': string_split(CASE WHEN length(c.characters) > 4 THEN substr(c.characters, 3, length(c.characters) - 4)
                                           WHEN c.characters IS NOT NULL THEN '' END, '","'),
           'average_rating': t.rating, 'is_known_for': coalesce(list_contains(string_split(c.known, ','), tconst), false)}
           ORDER BY tconst) AS credits
  FROM credits JOIN titles USING (tconst) GROUP BY nconst
), professions AS (
  SELECT nconst, list(DISTINCT name ORDER BY name) AS professions
  FROM (SELECT nconst, unnest(string_split(primary_professions, ',')) AS name FROM lines WHERE nconst IS NOT NULL)
  GROUP BY nconst
), persons AS (
  SELECT nconst, arg_max_null({'name': primary_name, 'born': birth_year, 'died': death_year}, src_pos) AS p
  FROM lines WHERE nconst IS NOT NULL GROUP BY nconst
)
SELECT nconst, p.name AS name, TRY_CAST(p.born AS INTEGER) AS birth_year, TRY_CAST(p.died AS INTEGER) AS death_year,
       coalesce(professions, []) AS professions, credits, mean_rating
FROM persons LEFT JOIN professions USING (nconst) JOIN careers USING (nconst)
