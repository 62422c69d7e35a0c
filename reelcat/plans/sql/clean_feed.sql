-- The cleaned snapshot: lower-case tt ids only, cells equal to \N turned into NULL.
SELECT src_pos, nullif(COLUMNS(* EXCLUDE (src_pos)), '\N')
FROM title_feed
WHERE starts_with(tconst, 'tt')
