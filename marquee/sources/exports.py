"""Raw export lines and the delivery manifest.

`title_exports` holds one row per delivered line with every payload field as
text; `export_files` lists the delivered files with their header columns. A
line may be delivered twice (an exact copy), so lines are identified by
(file_id, line_no).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import NULL_MARKERS, RAW_COLUMNS, REQUIRED_COLUMNS
from marquee.functions.text import null_markers


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder of tables."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return spark.read.parquet(path)


def map_null_markers(lines: DataFrame, columns=RAW_COLUMNS, markers=NULL_MARKERS) -> DataFrame:
    """Replace payload fields that are exactly a missing-value spelling by null."""
    present = set(lines.columns)
    return lines.select(
        *[
            null_markers(F.col(c), markers).alias(c) if c in columns and c in present else F.col(c)
            for c in lines.columns
        ]
    )


def missing_columns(header: str = "header", required=REQUIRED_COLUMNS):
    """Required columns absent from a header array, in the required order."""
    return F.filter(
        F.array(*[F.lit(c) for c in required]),
        lambda c: ~F.array_contains(F.col(header), c),
    )


def accepted_files(files: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """file_ids of listed files whose header holds every required column."""
    return files.where(F.size(missing_columns("header", required)) == 0).select("file_id")


def accepted_lines(lines: DataFrame, files: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Export lines of accepted files, null markers mapped.

    The manifest has one row per file, far fewer than lines; the semi join lets
    Catalyst broadcast it when its measured size is small and shuffle otherwise.
    Exact copies of a line are not removed here: every consumer groups by a key
    that copies share, so they collapse in that aggregation instead of costing
    a separate shuffle.
    """
    ok = accepted_files(files, required)
    return map_null_markers(lines.join(ok, "file_id", "left_semi"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); copies of a line are identical."""
    return lines.dropDuplicates(["file_id", "line_no"])
