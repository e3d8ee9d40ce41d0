"""Film-rental reports over a normalized rental schema.

Tables (columns used):

* ``film``          film_id, title, description, rental_duration, replacement_cost, rating
* ``actor``         actor_id, first_name, last_name
* ``film_actor``    actor_id, film_id
* ``category``      category_id, name
* ``film_category`` film_id, category_id
* ``inventory``     inventory_id, film_id
* ``rental``        inventory_id, customer_id
* ``customer``      customer_id, address_id, active (1 or 0)
* ``address``       address_id, city_id
* ``city``          city_id, city

Rankings keep ties where the report asks for them, through the bounded
top-k join of :mod:`granary.operators.ranking` rather than a window over the
whole table.  Money is summed as decimals so that equal totals compare equal
however the rows were partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.nesting import attach_nested, flatten, nest_sorted
from granary.operators.ranking import keep_max, top_k_with_ties

# Film columns that the cleaned film table leaves out.
UNUSED_FILM_COLUMNS = ("special_features", "fulltext", "last_update", "original_language_id")
FILM_CAST_DDL = "film_id BIGINT, title STRING, category_name STRING, actor STRING"


@dataclass
class FilmTables:
    film: DataFrame
    actor: DataFrame
    film_actor: DataFrame
    category: DataFrame
    film_category: DataFrame
    inventory: DataFrame
    rental: DataFrame
    customer: DataFrame
    address: DataFrame
    city: DataFrame


def _film_categories(t: FilmTables) -> DataFrame:
    """film_id with its category name (one row per film and category)."""
    return (t.film_category.join(t.category.select("category_id", F.col("name").alias("category_name")),
                                 on="category_id", how="inner")
            .select("film_id", "category_name"))


def _cast(t: FilmTables) -> DataFrame:
    """Actor-film pairs whose actor exists, with the actor's names."""
    return t.film_actor.join(t.actor, on="actor_id", how="inner")


def films_per_category(t: FilmTables) -> DataFrame:
    """Films per category, largest first; empty categories are absent."""
    counted = (t.film.select("film_id").join(_film_categories(t), on="film_id")
               .where(F.col("category_name").isNotNull())
               .groupBy("category_name").agg(F.count(F.lit(1)).alias("films_count")))
    return counted.orderBy(F.desc("films_count"), F.asc("category_name"))


def top_actors_by_rental_duration(t: FilmTables, k: int = 10) -> DataFrame:
    """The k actor names with the largest summed rental duration of their
    films; namesakes merge, NULL sums rank last, and ties at the cut are
    broken by name."""
    pairs = _cast(t).join(t.film.select("film_id", "rental_duration"), on="film_id")
    sums = (pairs.groupBy("first_name", "last_name")
            .agg(F.sum("rental_duration").cast("bigint").alias("rental_duration")))
    return sums.orderBy(F.desc_nulls_last("rental_duration"), F.asc_nulls_first("first_name"),
                        F.asc_nulls_first("last_name")).limit(k)


def costliest_category(t: FilmTables) -> DataFrame:
    """Categories with the highest total replacement cost, ties kept."""
    totals = (t.film.select("film_id", F.col("replacement_cost").cast("decimal(38,10)").alias("cost"))
              .join(_film_categories(t), on="film_id")
              .where(F.col("category_name").isNotNull())
              .groupBy("category_name").agg(F.sum("cost").alias("total")))
    return keep_max(totals, "total").select(
        "category_name", F.col("total").cast("double").alias("replacement_cost"))


def films_not_in_inventory(t: FilmTables) -> DataFrame:
    """Films with no inventory copy (anti join), ordered by title."""
    return (t.film.join(t.inventory.select("film_id"), on="film_id", how="left_anti")
            .select("film_id", "title").orderBy("title"))


def films_not_in_inventory_outer(t: FilmTables) -> DataFrame:
    """The same as a left join keeping rows without a match."""
    inv = t.inventory.select(F.col("film_id").alias("inv_film_id")).distinct()
    return (t.film.join(inv, t.film["film_id"] == inv["inv_film_id"], "left")
            .where(F.col("inv_film_id").isNull()).select("film_id", "title").orderBy("title"))


def films_not_in_inventory_except(t: FilmTables) -> DataFrame:
    """The same as a set difference of ids, then the titles (semi join)."""
    missing = t.film.select("film_id").subtract(t.inventory.select("film_id"))
    return (t.film.join(missing, on="film_id", how="left_semi")
            .select("film_id", "title").orderBy("title"))


def top_actors_in_category(t: FilmTables, category: str, k: int = 3) -> DataFrame:
    """Actor names whose appearance count in ``category`` is among the k
    highest distinct counts; all ties kept, namesakes merge."""
    in_category = _film_categories(t).where(F.col("category_name") == F.lit(category))
    counts = (_cast(t).join(in_category.select("film_id"), on="film_id")
              .groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("appearance")))
    return top_k_with_ties(counts, "appearance", k).select("first_name", "last_name", "appearance")


def _customer_cities(t: FilmTables) -> DataFrame:
    return (t.customer.join(t.address, on="address_id", how="inner")
            .join(t.city, on="city_id", how="inner")
            .select("customer_id", "active", "city"))


def customer_activity_by_city(t: FilmTables) -> DataFrame:
    """Active and inactive customers per city, most inactive first."""
    counted = (_customer_cities(t).groupBy("city")
               .agg(F.count(F.when(F.col("active") == 1, True)).alias("is_active"),
                    F.count(F.when(F.col("active") == 0, True)).alias("is_inactive")))
    return counted.orderBy(F.desc("is_inactive"), F.asc("city"))


A_CITIES = 'for "a" - cities'
DASH_CITIES = 'for "-" - cities'


def rental_time_by_category(t: FilmTables) -> DataFrame:
    """Days that films of each category were out, for customers in cities like
    'a%' and in cities like '%-%'; a city may count in both.

    The time from ``rental_date`` to ``return_date`` is exact to the microsecond
    and NULL when either is missing; a sum over no time at all is NULL.  Times are
    added per copy and customer before any join.
    """
    cities = (_customer_cities(t).select("customer_id", F.col("city").like("a%").alias("is_a"), F.col("city").like("%-%").alias("is_dash"))
              .where("is_a or is_dash"))
    elapsed = F.unix_micros(F.col("return_date").cast("timestamp")) - F.unix_micros(F.col("rental_date").cast("timestamp"))
    per_pair = t.rental.groupBy("inventory_id", "customer_id").agg(F.sum(elapsed.cast("decimal(20,0)")).alias("time"))
    rated = (per_pair.join(cities, "customer_id").groupBy("inventory_id", "is_a", "is_dash").agg(F.sum("time").alias("time"))
                     .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                     .join(_film_categories(t), "film_id").where("category_name is not null"))

    def days(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("time"))).cast("double") / 86_400_000_000
    return rated.groupBy("category_name").agg(days("is_a").alias("days_a_cities"), days("is_dash").alias("days_dash_cities"))


def top_category_by_city_pattern(t: FilmTables) -> DataFrame:
    """For cities like 'a%' and cities like '%-%', the categories with the
    largest rental duration summed over rentals; a city may count in both.

    Rentals are first counted per inventory copy and customer (combined
    map-side, so a busy customer or copy shrinks before any join), then per
    copy and pattern flags, so the film and category joins see one row per
    copy rather than per rental.
    """
    cities = (_customer_cities(t)
              .select("customer_id", F.col("city").like("a%").alias("is_a"),
                      F.col("city").like("%-%").alias("is_dash"))
              .where(F.col("is_a") | F.col("is_dash")))
    per_pair = (t.rental.groupBy("inventory_id", "customer_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_copy = (per_pair.join(cities, on="customer_id")
                .groupBy("inventory_id", "is_a", "is_dash").agg(F.sum("n").alias("n")))
    per_film = per_copy.join(t.inventory.select("inventory_id", "film_id"), on="inventory_id")
    rated = (per_film.join(t.film.select("film_id", "rental_duration"), on="film_id")
             .join(_film_categories(t), on="film_id")
             .where(F.col("category_name").isNotNull()))
    weighted = F.col("rental_duration").cast("bigint") * F.col("n")
    sums = rated.groupBy("category_name").agg(
        F.coalesce(F.sum(F.when(F.col("is_a"), weighted).otherwise(0)), F.lit(0)).alias("a_sum"),
        F.coalesce(F.sum(F.when(F.col("is_dash"), weighted).otherwise(0)), F.lit(0)).alias("dash_sum"))
    best_a = keep_max(sums.select("category_name", "a_sum"), "a_sum").select(
        "category_name", F.col("a_sum").cast("bigint").alias("rental_duration"),
        F.lit(A_CITIES).alias("description"))
    best_dash = keep_max(sums.select("category_name", "dash_sum"), "dash_sum").select(
        "category_name", F.col("dash_sum").cast("bigint").alias("rental_duration"),
        F.lit(DASH_CITIES).alias("description"))
    return best_a.unionByName(best_dash)


def film_catalogue(t: FilmTables) -> DataFrame:
    """Each film with its category and the ascending list of its actors' full
    names; a film without actors has an empty list."""
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    actors = nest_sorted(_cast(t), "film_id", full_name, "actors")
    films = (t.film.select("film_id", "title")
             .join(_film_categories(t), on="film_id", how="left"))
    return attach_nested(films, actors, "film_id", "actors").select(
        "film_id", "title", "category_name", "actors")


def film_cast_flat(catalogue: DataFrame) -> DataFrame:
    """One row per film and listed actor; films without actors vanish."""
    return flatten(catalogue, "actors", "actor")


def clean_films(film: DataFrame) -> DataFrame:
    """Drop unused columns, require title and description, drop repeats."""
    kept = film.drop(*[c for c in UNUSED_FILM_COLUMNS if c in film.columns])
    return (kept.where(F.col("title").isNotNull() & F.col("description").isNotNull())
            .dropDuplicates())


def cast_rows_per_surname(t: FilmTables) -> DataFrame:
    """Cast rows per actor surname, largest first."""
    counted = _cast(t).groupBy("last_name").agg(F.count(F.lit(1)).alias("cast_rows"))
    return counted.orderBy(F.desc("cast_rows"), F.asc_nulls_first("last_name"))


@dataclass
class CastExploration:
    """Views of a flat cast table (first_name, last_name, title, release_year,
    replacement_cost, language_id) used to explore it."""
    cast_of_title: DataFrame
    costly_rows: DataFrame
    release_years: DataFrame
    surnames: DataFrame
    rows_per_surname: DataFrame
    with_language: DataFrame


def explore_cast(flat_cast: DataFrame, languages: DataFrame, title: str,
                 min_cost: float = 20.0) -> CastExploration:
    """The cast of one title, rows costing more than ``min_cost``, distinct
    release years and surnames, rows per surname (largest first), and every
    row with its language name (left join on language_id)."""
    return CastExploration(
        cast_of_title=flat_cast.where(F.col("title") == F.lit(title)),
        costly_rows=flat_cast.where(F.col("replacement_cost") > F.lit(min_cost)),
        release_years=flat_cast.select("release_year").distinct(),
        surnames=flat_cast.select("last_name").distinct(),
        rows_per_surname=(flat_cast.groupBy("last_name").agg(F.count(F.lit(1)).alias("rows"))
                          .orderBy(F.desc("rows"), F.asc_nulls_first("last_name"))),
        with_language=flat_cast.join(
            languages.select("language_id", F.col("name").alias("language")),
            on="language_id", how="left"),
    )


# ---------------------------------------------------------------------------
# Writers
# ---------------------------------------------------------------------------

def write_clean_films(film: DataFrame, path: str) -> None:
    """Silver films partitioned by rating, replacing earlier contents."""
    clean_films(film).write.mode("overwrite").partitionBy("rating").parquet(path)


def publish_keeping_definition(spark: SparkSession, df: DataFrame, table: str, ddl: str,
                               path: str) -> DataFrame:
    """Replace the rows of ``table`` without dropping it: the table is
    declared once with ``ddl`` and refilled by position with INSERT
    OVERWRITE, so its definition survives every publish."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{path}'")
    df.write.insertInto(table, overwrite=True)
    return spark.table(table)
