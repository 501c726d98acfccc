"""Raw catalogue to star schema: four dimensions and the credit fact.

Keys are positions. ``show_id`` is the 0-based position of a line in
``row_pos`` order; genre, country and actor ids number the distinct items
from 1 in order of first appearance (``row_pos``, then position in the list);
the fact ``id`` is the 0-based position of a (line, genre, country, actor)
combination: the line's running offset plus the combination's position inside the line.

Two narrow tables are made from the feed and stored: the lines with their numbers, and
the items of all lists. The title dimension needs the feed's text once more; everything else comes from these two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.text import first_name, last_name, split_list
from reelstar.operators.explode import explode_list, first_seen
from reelstar.operators.keys import dense_ids, running_sums
from reelstar.operators.lookup import last_by_key
from reelstar.sources.feed import conform_feed
from reelstar.sources.sinks import holds_data, staged, table_rows, write_once

TITLE_COLUMNS = ["show_id", "title", "type", "director", "release_year", "rating",
                 "duration", "date_added", "description"]
FACT_COLUMNS = ["id", "show_id", "actor_id", "listed_in_id", "country_id"]


def surrogate_keys(scanned: DataFrame) -> DataFrame:
    """row_pos and show_id, the number of lines with a smaller row_pos."""
    return dense_ids(scanned.select("row_pos"), ["row_pos"], "show_id", start=0)


def dim_title(scanned: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per line with typed attributes and the 0-based show_id.

    Only positions are sorted; the text meets its number in a join. ``lines`` may hold ``numbered_lines`` already.
    """
    ids = surrogate_keys(scanned) if lines is None else lines.select("row_pos", F.col("line_id").alias("show_id"))
    return conform_feed(scanned, ["row_pos"]).join(ids, "row_pos").select(*TITLE_COLUMNS)


def split_field(scanned: DataFrame, field: str, pos: str, item: str,
                null_item: str | None = None) -> DataFrame:
    """(row_pos, pos, item) per list item of ``field``; a null field is one
    item, null or ``null_item``."""
    col = F.col(field) if null_item is None else F.coalesce(F.col(field), F.lit(null_item))
    return explode_list(scanned, split_list(col), pos, item, ["row_pos"])


def first_items(scanned: DataFrame, field: str, value: str, null_item: str | None = None) -> DataFrame:
    """Distinct items of ``field`` with first_row_pos and first_pos of their
    first appearance (row_pos, then position in the list)."""
    items = split_field(scanned, field, "pos", value, null_item)
    return first_seen(items, value, "row_pos", "pos", "first_row_pos", "first_pos")


# List fields of a line, by the tag of their items.
GENRE, COUNTRY, ACTOR = 0, 1, 2
LIST_FIELDS = {GENRE: "listed_in", COUNTRY: "country", ACTOR: "cast"}


def _tagged(tag: int) -> Column:
    items = F.coalesce(split_list(F.col(LIST_FIELDS[tag])), F.array(F.lit(None).cast("string")))
    return F.transform(items, lambda x, i: F.struct(F.lit(tag).alias("field"), i.alias("pos"), x.alias("item")))


def line_items(scanned: DataFrame, *fields: int) -> DataFrame:
    """row_pos, field, pos and item for every item of the given lists, or of all. A null list is one null item."""
    return scanned.select("row_pos", F.inline(F.concat(*map(_tagged, fields or LIST_FIELDS))))


def members(items: DataFrame) -> DataFrame:
    """field, item and id of every distinct item, numbered from 1 in each field by first appearance.

    A missing cast is the member ''; other missing lists are a null member.
    """
    named = items.select("row_pos", "pos", F.struct("field", F.when(
        F.col("field") == ACTOR, F.coalesce("item", F.lit(""))).otherwise(F.col("item")).alias("item")).alias("member"))
    seen = first_seen(named, "member", "row_pos", "pos", "first_row_pos", "first_pos").select(
        "member.*", "first_row_pos", "first_pos")
    numbered = dense_ids(seen, ["field", "first_row_pos", "first_pos"], "_n")
    starts = numbered.groupBy("field").agg(F.min("_n").alias("_start"))
    return numbered.join(starts, "field").select("field", "item", (F.col("_n") - F.col("_start") + 1).alias("id"))


def _dimension(scanned: DataFrame, found: DataFrame | None, field: int, key: str, name: str) -> DataFrame:
    found = members(line_items(scanned, field)) if found is None else found
    return found.where(F.col("field") == field).select(F.col("id").alias(key), F.col("item").alias(name))


def distinct_first_seen_genres(scanned: DataFrame) -> DataFrame:
    """Distinct genre items with the row_pos and position of their first appearance."""
    return first_items(scanned, "listed_in", "listed_in")


def dim_genre(scanned: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """Distinct genres with 1-based ids. ``found`` may hold the ``members`` of the feed already, as for the other two."""
    return _dimension(scanned, found, GENRE, "listed_in_id", "listed_in")


def dim_country(scanned: DataFrame, found: DataFrame | None = None) -> DataFrame:
    return _dimension(scanned, found, COUNTRY, "country_id", "country")


def cast_names(scanned: DataFrame) -> DataFrame:
    """Distinct cast items, a null cast giving the empty name ''."""
    return split_field(scanned, "cast", "pos", "full_name", null_item="").select("full_name").distinct()


def dim_actor(scanned: DataFrame, found: DataFrame | None = None, sep: str = "") -> DataFrame:
    """Distinct cast names with 1-based ids, first names and joined last names.

    A null cast contributes the member ''. Names are exact text, so case
    variants are different actors. Last-name pieces are joined with ``sep``
    (nothing by default; ' ' keeps the name's own spacing).
    """
    return _dimension(scanned, found, ACTOR, "actor_id", "full_name").select(
        "actor_id", "full_name", first_name(F.col("full_name")).alias("first_name"),
        last_name(F.col("full_name"), sep).alias("last_name"))


def multi_explode(scanned: DataFrame) -> DataFrame:
    """Every genre x country x actor combination of each line, genre outermost.

    A null field is one null item at position 0; repeated items are kept.
    """
    lists = scanned.select("row_pos", split_list(F.col("listed_in")).alias("_g"),
                           split_list(F.col("country")).alias("_c"),
                           split_list(F.col("cast")).alias("_a"))
    g = explode_list(lists, F.col("_g"), "genre_pos", "genre", ["row_pos", "_c", "_a"])
    c = explode_list(g, F.col("_c"), "country_pos", "country", ["row_pos", "genre_pos", "genre", "_a"])
    a = explode_list(c, F.col("_a"), "actor_pos", "actor",
                     ["row_pos", "genre_pos", "genre", "country_pos", "country"])
    return a.select("row_pos", "genre_pos", "country_pos", "actor_pos", "genre", "country", "actor")


def _n_items(list_col: Column) -> Column:
    return F.when(list_col.isNull(), F.lit(1)).otherwise(F.size(list_col)).cast("bigint")


def _ids(collected: Column, tag: int) -> Column:
    return F.transform(F.filter(collected, lambda s: s["field"] == tag), lambda s: s["id"])


def numbered_titles(scanned: DataFrame) -> DataFrame:
    """row_pos, title, show_id and show_id_by_title: each line's own id and the
    id of the last line with the same exact title (null for a null title).

    The title rides through the numbering pass, so linking needs one grouped
    max and one join on title, not a join back on row_pos.
    """
    ids = dense_ids(scanned.select("row_pos", "title"), ["row_pos"], "show_id", start=0)
    last = last_by_key(ids, "title", "show_id", "row_pos", "show_id_by_title")
    return ids.join(last, "title", "left").select("row_pos", "title", "show_id", "show_id_by_title")


def title_links(scanned: DataFrame) -> DataFrame:
    """row_pos and show_id_by_title: the show_id of the last line with the same
    exact title; a null title gives null."""
    return numbered_titles(scanned).select("row_pos", "show_id_by_title")


def numbered_lines(scanned: DataFrame) -> DataFrame:
    """row_pos, title, the 0-based line_id, the items of each list and ``start``, the fact rows of all earlier lines."""
    sizes = {f"n_{field}": _n_items(split_list(F.col(field))) for field in LIST_FIELDS.values()}
    lines = scanned.select("row_pos", "title", *(size.alias(name) for name, size in sizes.items()))
    rows = F.col("n_listed_in") * F.col("n_country") * F.col("n_cast")
    return running_sums(lines, ["row_pos"], {"line_id": None, "start": rows})


def fact_title(scanned: DataFrame, genres: DataFrame | None = None,
               countries: DataFrame | None = None, actors: DataFrame | None = None,
               link: str = "title", items: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The credit fact: one row per combination of multi_explode with dimension ids.

    ``id`` orders rows by row_pos, genre_pos, country_pos, actor_pos. A null
    cast gives a null actor_id (not the '' member); an empty item from a
    trailing separator gets the '' member's id. ``link='row'`` gives each line's credits
    the line's own show_id instead of that of the last line with its title. Stored dimensions,
    ``line_items`` and ``numbered_lines`` may be passed in; what is missing is derived from the feed.

    Items are matched to their dimension (genres and countries in one join, actors in
    another, each broadcast by Spark if small) and grouped back per line into id
    arrays. The combinations are then generated inside each line, so the fact id needs no sort.
    """
    items = staged(line_items(scanned), "line-items") if items is None else items
    lines = numbered_lines(scanned) if lines is None else lines
    found = members(items) if any(d is None for d in (genres, countries, actors)) else None
    genres = dim_genre(scanned, found) if genres is None else genres
    countries = dim_country(scanned, found) if countries is None else countries
    actors = dim_actor(scanned, found) if actors is None else actors

    def side(dim: DataFrame, value: str, key: str, field: int) -> DataFrame:
        return dim.where(F.col(value).isNotNull()).select(
            F.lit(field).alias("field"), F.col(value).alias("item"), F.col(key).alias("id"))

    small = side(genres, "listed_in", "listed_in_id", GENRE).unionByName(side(countries, "country", "country_id", COUNTRY))
    matched = [items.where(fits).join(known, ["field", "item"], "left").select("row_pos", "field", "pos", "id")
               for fits, known in ((F.col("field") != ACTOR, small),
                                   (F.col("field") == ACTOR, side(actors, "full_name", "actor_id", ACTOR)))]
    per_line = matched[0].unionByName(matched[1]).groupBy("row_pos").agg(
        F.array_sort(F.collect_list(F.struct("field", "pos", "id"))).alias("_ids"))
    per_line = per_line.select("row_pos", _ids(F.col("_ids"), GENRE).alias("_gi"),
                               _ids(F.col("_ids"), COUNTRY).alias("_ci"), _ids(F.col("_ids"), ACTOR).alias("_ai"))
    if link == "row":
        lines = lines.withColumn("show_id", F.col("line_id"))
    else:
        # Lines without a title match nothing; their position spreads them over the join's tasks.
        last = last_by_key(lines, "title", "line_id", "row_pos", "show_id").withColumn("_spread", F.lit(0).cast("bigint"))
        spread = F.when(F.col("title").isNull(), F.col("row_pos")).otherwise(0)
        lines = lines.withColumn("_spread", spread).join(last, ["title", "_spread"], "left")
    rows = per_line.join(lines.drop("title"), "row_pos")
    rows = rows.select("*", F.posexplode("_gi").alias("_gp", "listed_in_id"))
    rows = rows.select("*", F.posexplode("_ci").alias("_cp", "country_id"))
    rows = rows.select("*", F.posexplode("_ai").alias("_ap", "actor_id"))
    place = (F.col("_gp") * F.col("n_country") + F.col("_cp")) * F.col("n_cast") + F.col("_ap")
    return rows.withColumn("id", F.col("start") + place).select(*(F.col(c).cast("bigint") for c in FACT_COLUMNS))


STAR_TABLES = ["dim_title", "dim_genre", "dim_country", "dim_actor", "fact_title"]


def build_star(spark, scanned: DataFrame, locations: dict[str, str], link: str = "title") -> DataFrame:
    """Write the four dimensions, then the fact built on the stored dimensions.

    A location that already holds data is left as it is, so a rerun is a no-op
    per table. Returns table_name and the row count each location holds.
    """
    if not all(holds_data(spark, locations[n]) for n in STAR_TABLES):
        lines, items = numbered_lines(scanned), staged(line_items(scanned), "line-items")
        found = members(items)
        for name, table in {"dim_title": dim_title(scanned, lines), "dim_genre": dim_genre(scanned, found),
                            "dim_country": dim_country(scanned, found), "dim_actor": dim_actor(scanned, found)}.items():
            write_once(spark, table, locations[name])
        stored = [spark.read.parquet(locations[n]) for n in ("dim_genre", "dim_country", "dim_actor")]
        write_once(spark, fact_title(scanned, *stored, link, items, lines), locations["fact_title"])
    return table_rows(spark, [(n, locations[n]) for n in STAR_TABLES])
