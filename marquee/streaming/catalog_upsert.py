"""Keep the catalog current while export lines keep arriving.

Export lines are read as a file stream and the catalog is kept as a
log-structured table: a compacted base plus per-batch deltas. Each
micro-batch:

1. sets aside lines of files that are not accepted (unlisted, or a header
   lacking a required column) under `set_aside/batch=<id>`;
2. reduces its accepted lines to one winner per title key, the smallest
   (file_id, line_no), with a map-side-combining aggregation, and writes
   only those winners as `delta/batch=<id>`: the write grows with the batch,
   not with the table;
3. every `compact_every` batches, folds the newest base and the deltas since
   into a new base `base/upto=<id>`.

The table is the newest base and the later deltas, reduced per key by the
same keep-first rule. Keep-first is a minimum, so the order in which lines
arrive does not matter: a late line with a smaller (file_id, line_no)
replaces the current row, a larger one is ignored, and a copy changes
nothing. A batch replayed after a restart (the stream checkpoint records
which batches committed) rewrites its own delta from the same input. A base
is read only after its marker `finished/upto=<id>` is written, so one left half
written is ignored and written anew: no key is lost or doubled. Older bases and deltas stay for
audit; pruning them is left to a retention job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.config import CATALOG_COLUMNS
from marquee.operators.catalog import derive_columns, keyed_lines
from marquee.sources.exports import accepted_files, map_null_markers
from marquee.streaming.tables import read_if_any

_STATE = ("file_id", "line_no", "platform", "title", "type", "release_year", "duration", "listed_in", "country", "cast")


def _newest_base(spark: SparkSession, table_dir: str) -> int | None:
    """Last batch folded into a finished base."""
    finished = read_if_any(spark, os.path.join(table_dir, "finished"))
    return None if finished is None else finished.agg(F.max("upto")).first()[0]


def _state_rows(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame | None:
    """Newest finished base and the deltas after it (up to `upto`), unreduced."""
    deltas = read_if_any(spark, os.path.join(table_dir, "delta"))
    base_v = _newest_base(spark, table_dir)
    parts = []
    if base_v is not None:
        parts.append(spark.read.parquet(os.path.join(table_dir, "base", f"upto={base_v}")))
    if deltas is not None:
        d = deltas
        if base_v is not None:
            d = d.where(F.col("batch") > base_v)
        if upto is not None:
            d = d.where(F.col("batch") <= upto)
        parts.append(d.drop("batch"))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def _keep_first(rows: DataFrame) -> DataFrame:
    return rows.groupBy("title_id").agg(F.min(F.struct(*_STATE)).alias("w")).select("title_id", "w.*")


def upsert_batch(batch: DataFrame, batch_id: int, files: DataFrame, table_dir: str, set_aside_dir: str,
                 compact_every: int = 10) -> None:
    """Merge one micro-batch of raw export lines into the catalog table."""
    spark = batch.sparkSession
    ok = accepted_files(files)
    batch.join(ok, "file_id", "left_anti").write.mode("overwrite").parquet(
        os.path.join(set_aside_dir, f"batch={batch_id}")
    )
    lines = map_null_markers(batch.join(ok, "file_id", "left_semi"))
    winners = _keep_first(keyed_lines(lines).select("title_id", *_STATE))
    winners.write.mode("overwrite").parquet(os.path.join(table_dir, "delta", f"batch={batch_id}"))
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        compact(spark, table_dir, batch_id)


def compact(spark: SparkSession, table_dir: str, upto: int) -> None:
    """Fold the newest base and the deltas up to batch `upto` into a new base.

    The base counts only once its marker is there, which is written last. A
    finished base is never written again.
    """
    newest = _newest_base(spark, table_dir)
    if newest is not None and newest >= upto:
        return
    rows = _state_rows(spark, table_dir, upto)
    if rows is not None:
        _keep_first(rows).write.mode("overwrite").parquet(os.path.join(table_dir, "base", f"upto={upto}"))
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(os.path.join(table_dir, "finished", f"upto={upto}"))


def start_catalog_upsert(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files: DataFrame,
    table_dir: str,
    set_aside_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start the upsert stream over the export files arriving in `landing_dir`."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: upsert_batch(df, bid, files, table_dir, set_aside_dir, compact_every)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_catalog_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current catalog: newest base and later deltas, keep-first per key,
    as the sixteen catalog columns."""
    rows = _state_rows(spark, table_dir)
    if rows is None:
        raise FileNotFoundError(f"no catalog data under {table_dir}")
    state = _keep_first(rows)
    return derive_columns(state.drop("file_id", "line_no")).select(*CATALOG_COLUMNS)
