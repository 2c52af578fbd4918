"""Feature encoders: titles as sets of named 0/1 features.

The canonical feature form is the sorted array `active` of the names a title
has; the wide 0/1 table, the long form and MLlib vectors are views of it.
Feature names are values rather than column names because real tokens contain
dots and may differ only in case.

Fitting (vocabularies, observed types) is separate from encoding, so a stored
vocabulary can encode new rows. Encoding is a single narrow projection with
the fitted values as literals: no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.config import CastFeatureConfig, CoreFeatureConfig
from marquee.functions.bins import bin_feature, bin_names
from marquee.operators.vocabulary import fit_vocabulary
from marquee.runtime import collect_bounded

MAX_TYPES = 10_000


def _string_array(values: Sequence[str]) -> Column:
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def label_flags(tokens: Column, vocab: Sequence[str], prefix: str, other: bool = True) -> Column:
    """Sorted distinct '<prefix><token>' names of tokens in `vocab`, plus
    '<prefix>Other' when any token is outside it. An empty list sets nothing.
    """
    vocab = list(vocab)
    if vocab:
        known = F.filter(tokens, lambda t: t.isin(vocab))
        unknown = F.exists(tokens, lambda t: ~t.isin(vocab))
    else:
        known = F.filter(tokens, lambda t: F.lit(False))
        unknown = F.size(tokens) > 0
    named = F.transform(known, lambda t: F.concat(F.lit(prefix), t))
    if other:
        other_flag = F.when(unknown, F.array(F.lit(f"{prefix}Other"))).otherwise(
            F.array().cast("array<string>")
        )
        named = F.concat(named, other_flag)
    return F.array_sort(F.array_distinct(named))


def type_feature(type_col: Column) -> Column:
    """'Type_<type>', exactly as the type text reads; null for a null type."""
    return F.when(type_col.isNotNull(), F.concat(F.lit("Type_"), type_col))


def is_film(type_col: Column) -> Column:
    return F.lower(type_col) == F.lit("movie")


def is_series(type_col: Column) -> Column:
    return F.lower(type_col).contains("tv")


def year_feature(year: Column, edges: Sequence[int]) -> Column:
    """Decade bin of the year; an unknown year counts as 0."""
    return bin_feature(F.coalesce(year, F.lit(0)), "Year:", edges)


def minutes_feature(type_col: Column, minutes: Column, edges: Sequence[int]) -> Column:
    """Film-length bin, for films only; unknown length counts as 0."""
    return F.when(is_film(type_col), bin_feature(F.coalesce(minutes, F.lit(0)), "MovieMins:", edges))


def seasons_feature(type_col: Column, seasons: Column, edges: Sequence[int]) -> Column:
    """Season-count bin, for series only; unknown count counts as 0."""
    return F.when(is_series(type_col), bin_feature(F.coalesce(seasons, F.lit(0)), "TVSeasons:", edges))


def n_cast_feature(n_cast: Column, edges: Sequence[int]) -> Column:
    return bin_feature(n_cast, "NCast:", edges)


@dataclass(frozen=True)
class CoreSpace:
    """A fitted core feature space: vocabularies, observed types, parameters."""

    genres: tuple[str, ...]
    countries: tuple[str, ...]
    types: tuple[str, ...]
    config: CoreFeatureConfig

    @property
    def names(self) -> list[str]:
        """Every feature name, used or not, in code-point order."""
        cfg = self.config
        names = {f"Genre:{t}" for t in self.genres} | {"Genre:Other"}
        names |= {f"Country:{t}" for t in self.countries} | {"Country:Other"}
        names |= {f"Type_{t}" for t in self.types}
        names |= set(bin_names("Year:", cfg.year_bins))
        names |= set(bin_names("MovieMins:", cfg.movie_mins_bins))
        names |= set(bin_names("TVSeasons:", cfg.tv_seasons_bins))
        if cfg.include_n_cast:
            names |= set(bin_names("NCast:", cfg.n_cast_bins))
        return sorted(names)


@dataclass(frozen=True)
class CastSpace:
    """A fitted cast feature space: the actor vocabulary and parameters."""

    actors: tuple[str, ...]
    config: CastFeatureConfig

    @property
    def names(self) -> list[str]:
        names = {f"Actor:{t}" for t in self.actors}
        if self.config.include_n_cast:
            names |= set(bin_names("NCast:", self.config.n_cast_bins))
        return sorted(names)


def observed_types(catalog: DataFrame) -> list[str]:
    rows = collect_bounded(
        catalog.where(F.col("type").isNotNull()).select("type").distinct(), MAX_TYPES, "type values"
    )
    return sorted(r["type"] for r in rows)


def fit_core_space(catalog: DataFrame, cfg: CoreFeatureConfig = CoreFeatureConfig()) -> CoreSpace:
    """Fit the genre and country vocabularies and the observed type values."""
    return CoreSpace(
        genres=tuple(fit_vocabulary(catalog, "genres", cfg.top_genres)),
        countries=tuple(fit_vocabulary(catalog, "countries", cfg.top_countries)),
        types=tuple(observed_types(catalog)),
        config=cfg,
    )


def fit_cast_space(catalog: DataFrame, cfg: CastFeatureConfig = CastFeatureConfig()) -> CastSpace:
    return CastSpace(actors=tuple(fit_vocabulary(catalog, "cast_list", cfg.top_actors)), config=cfg)


def core_blocks(catalog: DataFrame, space: CoreSpace) -> DataFrame:
    """Every core block of every title, one column each."""
    cfg = space.config
    t = F.col("type")
    return catalog.select(
        "title_id",
        label_flags(F.col("genres"), space.genres, "Genre:").alias("genre_features"),
        label_flags(F.col("countries"), space.countries, "Country:").alias("country_features"),
        type_feature(t).alias("type_feature"),
        year_feature(F.col("release_year"), cfg.year_bins).alias("year_feature"),
        minutes_feature(t, F.col("duration_mins"), cfg.movie_mins_bins).alias("minutes_feature"),
        seasons_feature(t, F.col("duration_seasons"), cfg.tv_seasons_bins).alias("seasons_feature"),
        (n_cast_feature(F.col("n_cast"), cfg.n_cast_bins) if cfg.include_n_cast else F.lit(None).cast("string")).alias("ncast_feature"),
    )


def core_features(catalog: DataFrame, space: CoreSpace) -> DataFrame:
    """(title_id, active, n_active): the sorted set of a title's core features."""
    blocks = core_blocks(catalog, space)
    singles = F.array_compact(
        F.array("type_feature", "year_feature", "minutes_feature", "seasons_feature", "ncast_feature")
    )
    active = F.array_sort(F.array_distinct(F.concat("genre_features", "country_features", singles)))
    return blocks.select("title_id", active.alias("active")).withColumn(
        "n_active", F.size("active").cast("int")
    )


def cast_features(catalog: DataFrame, space: CastSpace) -> DataFrame:
    """(title_id, active, n_active): top-actor flags and the cast-size bin."""
    cfg = space.config
    actors = label_flags(F.col("cast_list"), space.actors, "Actor:", other=False)
    parts = [actors]
    if cfg.include_n_cast:
        parts.append(F.array_compact(F.array(n_cast_feature(F.col("n_cast"), cfg.n_cast_bins))))
    active = F.array_sort(F.array_distinct(F.concat(*parts)))
    return catalog.select("title_id", active.alias("active")).withColumn(
        "n_active", F.size("active").cast("int")
    )


def feature_dictionary(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(index, feature, block) for a sorted list of feature names."""
    rows = [(i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "index int, feature string")
    return df.withColumn("block", F.regexp_extract("feature", r"^([^:_]*)", 1))


def with_indices(features: DataFrame, names: Sequence[str], col: str = "active") -> DataFrame:
    """Add `idx`, the 0-based positions of the active names in `names`."""
    lookup = _string_array(names)
    return features.withColumn(
        "idx", F.transform(F.col(col), lambda n: (F.array_position(lookup, n) - 1).cast("int"))
    )


def long_form(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """(title_id, feature, index): one row per title and active feature."""
    lookup = _string_array(names)
    exploded = features.select("title_id", F.explode("active").alias("feature"))
    return exploded.withColumn("index", (F.array_position(lookup, F.col("feature")) - 1).cast("int"))


def wide_columns(names: Sequence[str]) -> dict[str, str]:
    """The wide table's column for each feature name.

    Column names that differ only in case count as equal in Spark, so the second
    and later ones, in the order of `names`, get `~2`, `~3` and so on.
    """
    taken, columns = {"title_id"}, {}
    for name in names:
        column, n = name, 1
        while column.lower() in taken:
            n += 1
            column = f"{name}~{n}"
        taken.add(column.lower())
        columns[name] = column
    return columns


def wide_form(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """One TINYINT 0/1 column per feature name (see `wide_columns`), keyed by title_id."""
    return features.select(
        "title_id",
        *[F.array_contains("active", n).cast("tinyint").alias(c) for n, c in wide_columns(names).items()],
    )


def from_wide(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """The active-set form of a wide 0/1 table made with the same `names`."""
    flags = [F.when(F.col(f"`{c}`") == 1, F.lit(n)) for n, c in wide_columns(names).items()]
    active = F.array_sort(F.array_compact(F.array(*flags))) if flags else F.array().cast("array<string>")
    return wide.select("title_id", active.alias("active")).withColumn("n_active", F.size("active").cast("int"))


FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType(), False),
        T.StructField("active", T.ArrayType(T.StringType(), False), False),
        T.StructField("n_active", T.IntegerType(), False),
    ]
)
