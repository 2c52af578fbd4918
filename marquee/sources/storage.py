"""Sinks and scans of the catalog engine's stored tables.

Every sink overwrites its location, so rerunning a job with the same
parameters replaces its outputs. Every scan fails with an error naming the
location when it is missing (or, for feature tables, empty). A stored table
is also where long jobs cut their lineage: later stages read it back
instead of recomputing it, so a lost executor costs a re-read, not a rebuild.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.config import CATALOG_COLUMNS
from marquee.runtime import checkpoint

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("release_year", T.LongType()),
        T.StructField("duration_mins", T.LongType()),
        T.StructField("duration_seasons", T.LongType()),
        T.StructField("listed_in", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("cast_list", T.ArrayType(T.StringType())),
        T.StructField("n_genres", T.LongType()),
        T.StructField("n_countries", T.LongType()),
        T.StructField("n_cast", T.LongType()),
    ]
)

CORE_META_SCHEMA = T.StructType(
    [
        T.StructField("top_genres", T.ArrayType(T.StringType())),
        T.StructField("top_countries", T.ArrayType(T.StringType())),
        T.StructField(
            "config",
            T.StructType(
                [
                    T.StructField("top_genres", T.IntegerType()),
                    T.StructField("top_countries", T.IntegerType()),
                    T.StructField("year_bins", T.ArrayType(T.IntegerType())),
                    T.StructField("movie_mins_bins", T.ArrayType(T.IntegerType())),
                    T.StructField("tv_seasons_bins", T.ArrayType(T.IntegerType())),
                    T.StructField("include_n_cast", T.BooleanType()),
                ]
            ),
        ),
    ]
)

CAST_META_SCHEMA = T.StructType(
    [
        T.StructField("top_actors", T.ArrayType(T.StringType())),
        T.StructField(
            "config",
            T.StructType([T.StructField("top_actors", T.IntegerType()), T.StructField("include_n_cast", T.BooleanType())]),
        ),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("use_cosine", T.BooleanType()),
        T.StructField("top_genres", T.IntegerType()),
        T.StructField("top_countries", T.IntegerType()),
        T.StructField("top_actors", T.IntegerType()),
        T.StructField("build_cast", T.BooleanType()),
        T.StructField("random_state", T.IntegerType()),
    ]
)

REPORT_SCHEMAS = {
    "cluster_examples": [
        ("title_id", "string"), ("title", "string"), ("platform", "string"), ("type", "string"),
        ("release_year", "bigint"), ("cluster", "int"),
    ],
    "cluster_summary": [("cluster", "int"), ("rank", "int"), ("feature", "string"), ("mean", "double")],
}


class MissingTableError(FileNotFoundError):
    """Raised when a stored table is missing or empty."""


def _read_parquet(spark: SparkSession, path: str, what: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingTableError(f"{what} not found at {path}") from exc


def stored(table: DataFrame, path: str) -> DataFrame:
    """`table` written to `path`, replacing what was there, and read back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _sorted(df: DataFrame, key: str | None) -> DataFrame:
    # A range-partitioned sort: output files are in key order without
    # funnelling the table through one task.
    return df.orderBy(key) if key else df


# ------------------------------------------------------------------ catalog


def save_catalog(catalog: DataFrame, path: str, sort: bool = True) -> None:
    """Write the catalog, replacing what was stored there."""
    _sorted(catalog.select(*CATALOG_COLUMNS), "title_id" if sort else None).write.mode("overwrite").parquet(path)


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored catalog; a missing location is an error naming it."""
    df = _read_parquet(spark, path, "catalog")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])


# ------------------------------------------------------------------ features


def feature_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def meta_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}_meta")


def save_features(features: DataFrame, root: str, name: str, sort: bool = True) -> str:
    """Write a feature table (title_id, active, n_active) under `name`."""
    path = feature_path(root, name)
    _sorted(features.select("title_id", "active", "n_active"), "title_id" if sort else None).write.mode(
        "overwrite"
    ).parquet(path)
    return path


def load_features(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a feature table; a missing or empty table is an error."""
    path = feature_path(root, name)
    df = _read_parquet(spark, path, f"feature table {name}")
    if df.limit(1).count() == 0:
        raise MissingTableError(f"feature table {name} at {path} is empty")
    return df


def save_meta(spark: SparkSession, meta: dict, schema: T.StructType, root: str, name: str) -> str:
    """Write feature metadata (vocabularies and parameters) as one JSON row."""
    path = meta_path(root, name)
    spark.createDataFrame([meta], schema).coalesce(1).write.mode("overwrite").json(path)
    return path


def load_meta(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    path = meta_path(root, name)
    try:
        df = spark.read.schema(schema).json(path)
    except AnalysisException as exc:
        raise MissingTableError(f"metadata of {name} not found at {path}") from exc
    return df


def save_bundle(spark: SparkSession, features: DataFrame, meta: dict, schema: T.StructType, root: str, name: str) -> None:
    """Write a feature table and its metadata together under one name."""
    save_features(features, root, name)
    save_meta(spark, meta, schema, root, name)


# ------------------------------------------------------------------ labels


def labels_name(k: int, method: str = "kmeans") -> str:
    return f"clusters_{method}_k{k}"


def save_labels(labels: DataFrame, root: str, name: str) -> str:
    path = os.path.join(root, name)
    labels.select("title_id", F.col("cluster").cast("int")).orderBy("title_id").write.mode("overwrite").parquet(path)
    return path


def load_labels(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = _read_parquet(spark, os.path.join(root, name), f"labels {name}")
    return df.select("title_id", F.col("cluster").cast("int"))


# ------------------------------------------------------------------ reports


def save_report_csv(df: DataFrame, path: str) -> str:
    """Write a small report as one headed CSV with standard quoting.

    Fields with commas, quotes or newlines are quoted and quotes are doubled;
    leading and trailing blanks are kept. Reports hold at most k * n rows, so
    a single output file is safe.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def reported(df: DataFrame, root: str, name: str) -> DataFrame:
    """The rows of a report, written as CSV under `name` and computed once."""
    rows = checkpoint(df)
    save_report_csv(rows, os.path.join(root, name))
    return rows


def load_report_csv(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read a headed CSV report back, binding columns by header name."""
    try:
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .csv(path)
        )
    except AnalysisException as exc:
        raise MissingTableError(f"report not found at {path}") from exc
    return raw.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in columns])


# ------------------------------------------------------------------ manifest


def save_manifest(spark: SparkSession, manifest: dict, root: str) -> DataFrame:
    df = spark.createDataFrame([manifest], MANIFEST_SCHEMA)
    df.coalesce(1).write.mode("overwrite").json(os.path.join(root, "run_config"))
    return df


def load_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(root, "run_config"))
