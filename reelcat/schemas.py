"""Schemas of the wide feed and of the normalised catalogue.

The wide feed is one line per (title, alternative title, credited person).  Every
feed column arrives as raw text; ``src_pos`` sorts the lines in file order and is
the only ordering the loaders rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 text columns of the wide feed, in file order.
FEED_COLUMNS = [
    "ordering_x", "title", "region", "language", "types", "attributes", "is_original_title",
    "tconst", "title_type", "primary_title", "original_title", "runtime_minutes", "genres",
    "avg_rating", "num_votes", "directors", "writers", "ordering_y", "nconst", "category",
    "job", "characters", "primary_name", "birth_year", "death_year", "primary_professions",
    "known_for_titles",
]

# Header names used by the CSV export, in the same order as FEED_COLUMNS.
CSV_HEADER = [
    "ordering_x", "title", "region", "language", "types", "attributes", "isOriginalTitle",
    "tconst", "titleType", "primaryTitle", "originalTitle", "runtimeMinutes", "genres",
    "averageRating", "numVotes", "directors", "writers", "ordering_y", "nconst", "category",
    "job", "characters", "primaryName", "birthYear", "deathYear", "primaryProfession",
    "knownForTitles",
]

# Feed columns that hold whole numbers, a decimal number, a 0/1 flag or comma lists.
INT_COLUMNS = ["ordering_x", "runtime_minutes", "num_votes", "ordering_y", "birth_year", "death_year"]
DOUBLE_COLUMNS = ["avg_rating"]
FLAG_COLUMNS = ["is_original_title"]
LIST_COLUMNS = ["types", "attributes", "genres", "directors", "writers", "primary_professions",
                "known_for_titles"]

NULL_TOKEN = "\\N"

FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField("src_pos", T.LongType())] + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

UPDATES_TEXT_SCHEMA = T.StructType(
    [T.StructField("src_pos", T.LongType()), T.StructField("batch_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("arrived_at", T.TimestampType())]
)

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
          "boolean": T.BooleanType(), "array<string>": T.ArrayType(T.StringType())}


def table_schema(*fields: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])


# Stored catalogue tables.  Ids are longs; link tables hold the ids of their parents.
CATALOGUE_SCHEMAS: dict[str, T.StructType] = {
    "contents": table_schema(
        ("content_id", "long"), ("tconst", "string"), ("type", "string"), ("primary_title", "string"),
        ("original_title", "string"), ("runtime_minutes", "int"), ("average_rating", "double"),
        ("num_votes", "int")),
    "genres": table_schema(("genre_id", "long"), ("name", "string")),
    "content_genre": table_schema(("content_id", "long"), ("genre_id", "long")),
    "titles": table_schema(
        ("title_id", "long"), ("name", "string"), ("type", "string"), ("region", "string"),
        ("language", "string"), ("attributes", "string"), ("is_original_title", "boolean"),
        ("content_id", "long")),
    "professions": table_schema(("profession_id", "long"), ("name", "string")),
    "persons": table_schema(("person_id", "long"), ("nconst", "string"), ("name", "string"),
                       ("birth_year", "int"), ("death_year", "int")),
    "person_profession": table_schema(("person_id", "long"), ("profession_id", "long")),
    "person_content": table_schema(
        ("person_id", "long"), ("content_id", "long"), ("person_profession_id", "long"),
        ("person_job", "string"), ("characters", "array<string>"), ("is_known_for", "boolean")),
}

# Parents are written before children so that a replay after a crash can resolve every link.
CATALOGUE_TABLES = ["contents", "genres", "content_genre", "titles", "professions", "persons",
                    "person_profession", "person_content"]
WRITE_ORDER = ["contents", "genres", "professions", "persons", "content_genre", "titles",
               "person_profession", "person_content"]

# Id column of each table that owns ids.
ID_COLUMNS = {"contents": "content_id", "genres": "genre_id", "titles": "title_id",
              "professions": "profession_id", "persons": "person_id"}

# The columns that tell a table's rows apart, once ids are replaced by the names they stand for.
NATURAL_KEYS = {
    "contents": ["tconst"], "genres": ["name"], "content_genre": ["tconst", "genre"],
    "titles": ["tconst", "name", "type", "region", "language"], "professions": ["name"], "persons": ["nconst"],
    "person_profession": ["nconst", "profession"], "person_content": ["nconst", "tconst"],
}

MART_TABLE = "dm_most_popular_genres"
MART_SCHEMA = table_schema(("genre", "string"), ("num_votes", "long"))

# Foreign references of the catalogue: (child table, child column, parent table, parent column).
REFERENCES = [
    ("titles", "content_id", "contents", "content_id"),
    ("content_genre", "content_id", "contents", "content_id"),
    ("content_genre", "genre_id", "genres", "genre_id"),
    ("person_profession", "person_id", "persons", "person_id"),
    ("person_profession", "profession_id", "professions", "profession_id"),
    ("person_content", "person_id", "persons", "person_id"),
    ("person_content", "content_id", "contents", "content_id"),
    ("person_content", "person_profession_id", "professions", "profession_id"),
]

# Column length limits of the catalogue, in characters.
MAX_LENGTH_RULES = [
    ("contents", "tconst", 128), ("contents", "type", 128), ("persons", "nconst", 128),
    ("persons", "name", 128), ("titles", "type", 128), ("genres", "name", 128),
    ("professions", "name", 128), ("titles", "region", 10), ("titles", "language", 10),
]
NOT_NULL_RULES = [
    ("contents", "type"), ("contents", "primary_title"), ("contents", "num_votes"),
    ("titles", "name"), ("persons", "name"), ("person_content", "person_profession_id"),
]
# Columns stored as numbers: whole numbers, except average_rating which is any number.
CAST_RULES = [
    ("contents", "runtime_minutes", "int"), ("contents", "num_votes", "int"),
    ("persons", "birth_year", "int"), ("persons", "death_year", "int"),
    ("contents", "average_rating", "double"),
]
