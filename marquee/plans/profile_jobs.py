"""Profiling jobs over the catalog and its feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.config import CATALOG_COLUMNS
from marquee.operators import profiling
from marquee.operators.encoders import fit_cast_space
from marquee.operators.platforms import compare_platforms
from marquee.operators.works import merge_works
from marquee.plans.inputs import catalog, core_inputs


def token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most common genres and countries with their counts."""
    return profiling.token_frequency(catalog(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per platform and per type."""
    return profiling.value_counts(catalog(spark, tables_dir))


def null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen catalog columns with the highest null share."""
    return profiling.null_rates(catalog(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact summary of release year, film minutes and season counts."""
    return profiling.numeric_summary(catalog(spark, tables_dir))


def numeric_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles."""
    return profiling.numeric_summary_approx(catalog(spark, tables_dir))


def distinct_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and estimated distinct tokens per list field."""
    return profiling.distinct_tokens_approx(catalog(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the catalog and both feature matrices."""
    inp = core_inputs(spark, tables_dir)
    n = inp.catalog.count()
    cast_space = fit_cast_space(inp.catalog)
    rows = [
        ("catalog", n, len(CATALOG_COLUMNS)),
        ("core_features", n, len(inp.space.names)),
        ("cast_features", n, len(cast_space.names)),
    ]
    return spark.createDataFrame(rows, "table string, n_rows bigint, n_columns bigint")


def platform_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works that each pair of platforms shares, and how alike their content is."""
    inp = core_inputs(spark, tables_dir)
    return compare_platforms(inp.catalog, inp.features, merge_works(inp.catalog)[0])
