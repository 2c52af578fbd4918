"""Feature jobs: vocabularies, encoder blocks, feature tables and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import CastFeatureConfig, CoreFeatureConfig
from marquee.operators import encoders as enc
from marquee.operators.vectors import l2_normalize_arrays
from marquee.operators.vocabulary import stored_vocabulary, vocabulary_table
from marquee.plans.inputs import cast_inputs, catalog, core_inputs
from marquee.runtime import scratch_path
from marquee.sources import storage
from marquee.sources.exports import read_table


def vocabulary(spark: SparkSession, tables_dir: str, core: CoreFeatureConfig = CoreFeatureConfig(),
               cast: CastFeatureConfig = CastFeatureConfig()) -> DataFrame:
    """(field, rank, token, n): the fitted genre, country and actor vocabularies."""
    cat = catalog(spark, tables_dir)
    return vocabulary_table(cat, {"genres": core.top_genres, "countries": core.top_countries, "cast_list": cast.top_actors})


def multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre and country flags of every title."""
    inp = core_inputs(spark, tables_dir)
    blocks = enc.core_blocks(inp.catalog, inp.space)
    return blocks.select("title_id", "genre_features", "country_features")


def one_hot_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type flag of every title."""
    cat = catalog(spark, tables_dir)
    return cat.select("title_id", enc.type_feature(F.col("type")).alias("type_feature"))


def year_bins(spark: SparkSession, tables_dir: str, cfg: CoreFeatureConfig = CoreFeatureConfig()) -> DataFrame:
    """The release-decade flag of every title."""
    cat = catalog(spark, tables_dir)
    return cat.select("title_id", enc.year_feature(F.col("release_year"), cfg.year_bins).alias("year_feature"))


def masked_duration_bins(spark: SparkSession, tables_dir: str, cfg: CoreFeatureConfig = CoreFeatureConfig()) -> DataFrame:
    """Film-length flags for films and season flags for series."""
    cat = catalog(spark, tables_dir)
    t = F.col("type")
    return cat.select(
        "title_id",
        enc.minutes_feature(t, F.col("duration_mins"), cfg.movie_mins_bins).alias("minutes_feature"),
        enc.seasons_feature(t, F.col("duration_seasons"), cfg.tv_seasons_bins).alias("seasons_feature"),
    )


def save_core(features: DataFrame, space: enc.CoreSpace, root: str) -> None:
    """Store core features with their vocabularies and parameters as X_core."""
    meta = {"top_genres": list(space.genres), "top_countries": list(space.countries), "config": space.config.as_record()}
    storage.save_bundle(features.sparkSession, features, meta, storage.CORE_META_SCHEMA, root, "X_core")


def save_cast(features: DataFrame, space: enc.CastSpace, root: str) -> None:
    """Store cast features with their vocabulary and parameters as X_cast."""
    meta = {"top_actors": list(space.actors), "config": space.config.as_record()}
    storage.save_bundle(features.sparkSession, features, meta, storage.CAST_META_SCHEMA, root, "X_cast")


def core_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(title_id, active, n_active): every title's core feature set, stored with
    its metadata and read back."""
    out, inp = out_dir or scratch_path(spark, "features"), core_inputs(spark, tables_dir)
    save_core(inp.features, inp.space, out)
    return storage.load_features(spark, out, "X_core")


def cast_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(title_id, active, n_active): every title's cast feature set, stored with
    its metadata and read back."""
    out, inp = out_dir or scratch_path(spark, "features"), cast_inputs(spark, tables_dir)
    save_cast(inp.features, inp.space, out)
    return storage.load_features(spark, out, "X_cast")


def feature_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(index, feature, block): the core feature space in code-point order."""
    inp = core_inputs(spark, tables_dir)
    return enc.feature_dictionary(spark, inp.space.names)


def feature_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title_id, feature, index): one row per title and active feature."""
    inp = core_inputs(spark, tables_dir)
    return enc.long_form(inp.features, inp.space.names)


def wide_core_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core matrix as one TINYINT 0/1 column per feature."""
    inp = core_inputs(spark, tables_dir)
    return enc.wide_form(inp.features, inp.space.names)


def encode_with_stored_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core and cast sets of the current catalog under stored vocabularies."""
    cat = catalog(spark, tables_dir).persist()
    snapshot = read_table(spark, tables_dir, "vocab_snapshot")
    core_cfg = CoreFeatureConfig()
    core_space = enc.CoreSpace(
        genres=tuple(stored_vocabulary(snapshot, "genres")),
        countries=tuple(stored_vocabulary(snapshot, "countries")),
        types=tuple(enc.observed_types(cat)),
        config=core_cfg,
    )
    cast_space = enc.CastSpace(actors=tuple(stored_vocabulary(snapshot, "cast_list")), config=CastFeatureConfig())
    core = enc.core_features(cat, core_space).select("title_id", F.col("active").alias("core_active"))
    cast = enc.cast_features(cat, cast_space).select("title_id", F.col("active").alias("cast_active"))
    return core.join(cast, "title_id")


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vec_id, norm, unit): every embedding scaled to unit length."""
    emb = read_table(spark, tables_dir, "embeddings")
    return l2_normalize_arrays(emb.select("vec_id", F.col("embedding").cast("array<double>").alias("v")), "v").select(
        "vec_id", "norm", "unit"
    )
