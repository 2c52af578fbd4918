"""Shared inputs of the jobs: the tables of a delivery folder and the plans
every job starts from (catalog, fitted feature spaces, feature tables)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.config import CastFeatureConfig, CoreFeatureConfig
from marquee.operators.catalog import build_catalog
from marquee.operators.encoders import (
    CastSpace,
    CoreSpace,
    cast_features,
    core_features,
    fit_cast_space,
    fit_core_space,
)
from marquee.sources.exports import read_table


def exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(title_exports, export_files) of a folder of tables."""
    return read_table(spark, tables_dir, "title_exports"), read_table(spark, tables_dir, "export_files")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog built from the folder's export lines."""
    return build_catalog(*exports(spark, tables_dir))


@dataclass
class CoreInputs:
    catalog: DataFrame
    space: CoreSpace
    features: DataFrame


def core_inputs(spark: SparkSession, tables_dir: str, cfg: CoreFeatureConfig = CoreFeatureConfig()) -> CoreInputs:
    """Catalog, fitted core space and core features.

    The catalog is persisted because fitting reads it several times before
    the features are encoded from it.
    """
    cat = catalog(spark, tables_dir).persist()
    space = fit_core_space(cat, cfg)
    return CoreInputs(cat, space, core_features(cat, space))


@dataclass
class CastInputs:
    catalog: DataFrame
    space: CastSpace
    features: DataFrame


def cast_inputs(spark: SparkSession, tables_dir: str, cfg: CastFeatureConfig = CastFeatureConfig()) -> CastInputs:
    cat = catalog(spark, tables_dir).persist()
    space = fit_cast_space(cat, cfg)
    return CastInputs(cat, space, cast_features(cat, space))
