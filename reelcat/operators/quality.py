"""Data-quality checks that stand in for the catalogue's database constraints.

Each rule is named ``table.column:check``.  Rules are counted with ``count_if`` in one
aggregate per table, so a batch is validated in a handful of scans of its
deduplicated tables, and all batches can be validated in the same pass by grouping on
``batch_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions import is_number, is_whole_number, none_key, null_token, split_list
from reelcat.schemas import CAST_RULES, MAX_LENGTH_RULES, NATURAL_KEYS, NOT_NULL_RULES, REFERENCES

# Natural-key column behind each stored column that a rule checks, where the names differ.
_SOURCE_COLUMN = {("person_content", "person_profession_id"): "profession"}

REPORT_SCHEMA = "batch_no int, rule string, violations bigint"


def _rules_for(table: str, column: Callable[[str], Column] = F.col) -> list[tuple[str, Column]]:
    """Each rule's name and the condition that breaks it; ``column`` finds a stored column's value."""
    def col(c: str) -> Column:
        return column(_SOURCE_COLUMN.get((table, c), c))

    rules: list[tuple[str, Column]] = []
    for t, c in NOT_NULL_RULES:
        if t == table:
            rules.append((f"{t}.{c}:not_null", col(c).isNull()))
    for t, c, n in MAX_LENGTH_RULES:
        if t == table:
            rules.append((f"{t}.{c}:max_length", F.length(col(c)) > n))
    for t, c, kind in CAST_RULES:
        if t == table:
            ok = is_whole_number(col(c)) if kind == "int" else is_number(col(c))
            rules.append((f"{t}.{c}:cast", col(c).isNotNull() & ~ok))
    return rules


def constraint_report(tables: dict[str, DataFrame], by: Sequence[str] = ("batch_no",)) -> DataFrame:
    """One row per (batch, rule) with a positive violation count.

    ``tables`` maps catalogue table names to their deduplicated natural-key rows, as
    ``NaturalBatch`` holds them, each carrying the ``by`` columns.
    """
    parts = []
    for table, df in tables.items():
        rules = _rules_for(table)
        if not rules:
            continue
        counts = df.groupBy(*by).agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
        per_rule = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                             for i, (name, _) in enumerate(rules)])
        parts.append(counts.select(*by, F.inline(per_rule)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.where(F.col("violations") > 0)


def _line_tables() -> dict:
    """How each checked table is keyed and deduplicated over the clean feed lines: the key
    expressions, whether the first or the last line wins, and which line column holds
    each checked stored column."""
    return {
        "contents": ({"tconst": F.col("tconst")}, "last",
                     {"tconst": "tconst", "type": "title_type", "primary_title": "primary_title",
                      "runtime_minutes": "runtime_minutes", "average_rating": "avg_rating",
                      "num_votes": "num_votes"}),
        "titles": ({"tconst": F.col("tconst"), "name": F.col("title"),
                    "type_key": F.coalesce("types", F.lit("None")),
                    "region_key": F.coalesce("region", F.lit("None")),
                    "language_key": F.coalesce("language", F.lit("None"))}, "first",
                   {"name": "title", "type": "types", "region": "region", "language": "language"}),
        "persons": ({"nconst": F.col("nconst")}, "last",
                    {"nconst": "nconst", "name": "primary_name", "birth_year": "birth_year",
                     "death_year": "death_year"}),
        "person_content": ({"tconst": F.col("tconst"), "nconst": F.col("nconst")}, "last",
                           {"profession": "category"}),
    }


def line_constraint_report(clean: DataFrame, by: Sequence[str] = ("batch_no",)) -> DataFrame:
    """``constraint_report`` computed straight from clean feed lines, without deduplicating rows.

    Each line's rule results for a table are packed into one integer bitmask, and the
    mask of the line that deduplication would keep is picked with ``max_by``/``min_by``
    over (int, long) buffers, which Spark hash-aggregates with a map-side partial, so no
    sort is needed.  The counts equal those over the deduplicated tables.
    """
    parts = []
    for table, (key, wins, columns) in _line_tables().items():
        rules = _rules_for(table)
        lines = clean.where(F.col("nconst").isNotNull()) if table == "persons" else clean
        renamed = lines.select(*by, "src_pos", *[e.alias(f"_key_{k}") for k, e in key.items()],
                               *[F.col(src).alias(dst) for dst, src in columns.items() if dst not in key])
        for k in key:
            if k in columns:
                renamed = renamed.withColumn(k, F.col(f"_key_{k}"))
        mask = sum((F.when(cond, F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, cond) in enumerate(rules)),
                   F.lit(0))
        pick = F.max_by if wins == "last" else F.min_by
        per_key = renamed.groupBy(*by, *[f"_key_{k}" for k in key]).agg(pick(mask, "src_pos").alias("_mask"))
        counts = per_key.groupBy(*by).agg(*[F.count_if((F.col("_mask").bitwiseAND(1 << i)) != 0).alias(f"_r{i}")
                                            for i in range(len(rules))])
        per_rule = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                             for i, (name, _) in enumerate(rules)])
        parts.append(counts.select(*by, F.inline(per_rule)))
    for table, source in (("genres", "genres"), ("professions", None)):
        if source:
            names = clean.select(*by, F.explode(F.split(source, ",", -1)).alias("name"))
        else:
            declared = clean.select(*by, F.explode(F.split("primary_professions", ",", -1)).alias("name"))
            names = declared.unionByName(clean.where(F.col("category").isNotNull())
                                         .select(*by, F.col("category").alias("name")))
        rules = _rules_for(table)
        distinct = names.distinct()
        counts = distinct.groupBy(*by).agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
        per_rule = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                             for i, (name, _) in enumerate(rules)])
        parts.append(counts.select(*by, F.inline(per_rule)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.where(F.col("violations") > 0)


def _breaks(table: str, rule: int) -> Callable[[Column], Column]:
    """A test of whether a single value breaks a table's rule."""
    return lambda value: F.coalesce(_rules_for(table, lambda _: value)[rule][1], F.lit(False))


def _line_rules(cell: Callable[[str], Column]) -> list[tuple[str, Column]]:
    """Each rule's name and the condition under which a clean feed line breaks it when it stands alone."""
    broken: list[tuple[str, Column]] = []
    for table, (_, _, columns) in _line_tables().items():
        applies = cell("nconst").isNotNull() if table == "persons" else F.lit(True)
        broken += [(name, applies & rule) for name, rule in _rules_for(table, lambda c, columns=columns: cell(columns[c]))]
    lists = {"genres": split_list(cell("genres")),
             "professions": F.concat(F.coalesce(split_list(cell("primary_professions")), F.array()), F.array(cell("category")))}
    for table, items in lists.items():
        for i, (name, _) in enumerate(_rules_for(table)):
            broken.append((name, F.exists(items, _breaks(table, i))))
    return sorted(broken, key=lambda b: b[0])


def line_faults() -> Column:
    """The names, in order, of all rules that a clean feed line breaks when it stands alone."""
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in _line_rules(F.col)]))


def is_faulty_line() -> Column:
    """Whether a raw feed line, once cleaned, breaks any rule when it stands alone; far cheaper than naming the rules."""
    return F.greatest(*[F.coalesce(rule, F.lit(False)) for _, rule in _line_rules(null_token)])


def natural_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored tables' rows with natural keys in place of ids, for the columns that make up a key.

    A link whose parent is missing has no natural key; ``foreign_key_orphans`` counts those.
    """
    def keyed(rows: DataFrame, id_col: str, parent: str, parent_id: str, key: str, alias: str) -> DataFrame:
        # A parent stored twice under one id must not double its children.
        names = tables[parent].groupBy(F.col(parent_id).alias(id_col)).agg(F.min(key).alias(alias))
        return rows.join(names, id_col)

    def title(rows: DataFrame) -> DataFrame:
        return keyed(rows, "content_id", "contents", "content_id", "tconst", "tconst")

    def person(rows: DataFrame) -> DataFrame:
        return keyed(rows, "person_id", "persons", "person_id", "nconst", "nconst")

    return tables | {
        "titles": title(tables["titles"]),
        "content_genre": keyed(title(tables["content_genre"]), "genre_id", "genres", "genre_id", "name", "genre"),
        "person_profession": keyed(person(tables["person_profession"]), "profession_id", "professions", "profession_id",
                                   "name", "profession"),
        "person_content": person(title(tables["person_content"])),
    }


def duplicate_keys(keyed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_values, copies): every natural key that more than one row of its table holds.

    ``keyed`` maps each table to rows that carry its key, as ``natural_keys`` gives them.  In a title's
    type, region and language NULL equals the text ``None``; any other missing part means no key.
    """
    out = None
    for table, parts in NATURAL_KEYS.items():
        key = [none_key(c) if table == "titles" and c in ("type", "region", "language") else F.col(c) for c in parts]
        rows = keyed[table].select(*[k.alias(c) for k, c in zip(key, parts, strict=True)]).dropna()
        found = rows.groupBy(*parts).agg(F.count("*").alias("copies")).where("copies > 1").select(
            F.lit(table).alias("table_name"), F.array(*parts).alias("key_values"), "copies")
        out = found if out is None else out.unionByName(found)
    return out


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose id matches no parent row, counted per reference; NULL ids are orphans."""
    parts = []
    for child, child_col, parent, parent_col in REFERENCES:
        kids = tables[child].select(F.col(child_col).alias("_id"))
        parents = tables[parent].select(F.col(parent_col).alias("_id"))
        orphans = kids.join(parents, "_id", "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
        parts.append(orphans.select(F.lit(f"{child}.{child_col}").alias("child"), F.lit(parent).alias("parent"),
                                    "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
