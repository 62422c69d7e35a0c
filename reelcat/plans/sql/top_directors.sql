-- The ten persons with the most director credits on movies.
WITH clean AS (
  SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N') FROM title_feed WHERE starts_with(tconst, 'tt')
), last_titles AS (
  SELECT tconst, arg_max_null({'type': title_type, 'title': primary_title, 'rating': avg_rating, 'votes': num_votes},
                              src_pos) AS r
  FROM clean GROUP BY tconst
), contents AS (
  SELECT tconst, r.type AS type, r.title AS primary_title,
         CASE WHEN regexp_matches(r.rating, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(r.rating) AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_matches(r.votes, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(r.votes) AS INTEGER) END AS num_votes
  FROM last_titles
), persons AS (
  SELECT nconst, arg_max_null(primary_name, src_pos) AS name FROM clean WHERE nconst IS NOT NULL GROUP BY nconst
), credits AS (
  SELECT tconst, nconst, arg_max_null(category, src_pos) AS profession
  FROM clean WHERE nconst IS NOT NULL GROUP BY tconst, nconst
)
, per_person AS (
  SELECT c.nconst, count(*) AS number_of_movies FROM credits c JOIN contents t USING (tconst)
  WHERE c.profession = 'director' AND t.type = 'movie' GROUP BY c.nconst
)
SELECT CAST(row_number() OVER (ORDER BY number_of_movies DESC, nconst) AS INTEGER) AS rank, nconst, p.name,
       number_of_movies
FROM per_person JOIN persons p USING (nconst)
QUALIFY rank <= 10
