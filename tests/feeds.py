"""Small hand-made feeds for tests.  All names, ids and numbers are made up for the tests."""

from reelcat.schemas import FEED_COLUMNS, FEED_TEXT_SCHEMA, UPDATES_TEXT_SCHEMA

# Values of the columns a row does not set: valid constants.
DEFAULTS = {c: None for c in FEED_COLUMNS} | {
    "ordering_x": "1", "title": "Aka", "region": "US", "language": "en", "types": "original",
    "attributes": "\\N", "is_original_title": "1", "title_type": "movie", "primary_title": "T",
    "original_title": "T", "runtime_minutes": "90", "genres": "Drama", "avg_rating": "5.0",
    "num_votes": "10", "directors": "\\N", "writers": "\\N", "ordering_y": "1", "nconst": "nm0",
    "category": "actor", "job": "\\N", "characters": "\\N", "primary_name": "P", "birth_year": "1970",
    "death_year": "\\N", "primary_professions": "actor", "known_for_titles": "\\N",
}


def feed_rows(rows: list[dict]) -> list[tuple]:
    return [tuple([r["src_pos"]] + [r.get(c, DEFAULTS[c]) for c in FEED_COLUMNS]) for r in rows]


def write_feed(spark, folder: str, rows: list[dict], updates: list[dict] | None = None) -> str:
    spark.createDataFrame(feed_rows(rows), FEED_TEXT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/title_feed.parquet")
    upd = [tuple([r["src_pos"], r["batch_no"]] + [r.get(c, DEFAULTS[c]) for c in FEED_COLUMNS] + [None])
           for r in (updates or [])]
    spark.createDataFrame(upd, UPDATES_TEXT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/feed_updates.parquet")
    return folder


def golden_rows() -> list[dict]:
    """Ten lines whose answers are worked out by hand."""
    spec = [
        (1, "tt1", "movie", "Alpha", "Drama,Comedy", "8.0", "60000", "nm1", "Ann", "actress"),
        (2, "tt1", "movie", "Alpha", "Drama,Comedy", "8.0", "60000", "nm2", "Bo", "actor"),
        (3, "tt1", "movie", "Alpha", "Drama,Comedy", "8.0", "60000", "nm2", "Bo", "director"),
        (4, "tt2", "movie", "Beta", "Drama", "4.0", "50000", "nm1", "Ann", "actress"),
        (5, "tt2", "movie", "Beta", "Drama", "4.0", "50000", "nm2", "Bo", "director"),
        (6, "tt3", "short", "Gamma", "Comedy", "2.0", "70000", "nm3", "Ann", "actor"),
        (7, "tt3", "short", "Gamma", "Comedy", "2.0", "70000", "nm2", "Bo", "director"),
        (8, "tt4", "movie", "Delta", "\\N", "\\N", "90000", "nm4", "Cy", "actor"),
        (9, "tt4", "movie", "Delta", "\\N", "\\N", "90000", "nm5", "Di", "producer"),
        (10, "xx5", "movie", "Junk", "Drama", "9.0", "5", "nm1", "Ann", "actress"),
    ]
    keys = ["src_pos", "tconst", "title_type", "primary_title", "genres", "avg_rating", "num_votes", "nconst",
            "primary_name", "category"]
    return [dict(zip(keys, row)) for row in spec]
