"""Session-level helpers: shared work folders and size-checked broadcasts.

Iterative jobs cut their lineage with `DataFrame.checkpoint()`, which needs a
checkpoint folder that every executor can reach. The folder comes from the
session setting `spark.checkpoint.dir`; only a local-mode session without that
setting gets a fresh temporary folder, since a machine-local folder is
meaningless on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Largest number of rows a side may have to be broadcast by the helpers here.
DEFAULT_BROADCAST_ROWS = 200_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder for checkpoints and job scratch tables.

    The session setting is fixed once the session starts, so a local-mode
    session without it gets one temporary folder per application instead.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="marquee-")
    return _LOCAL_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the shared checkpoint folder and return it."""
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder for one job's output."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` reliably in the shared folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_count(df: DataFrame, limit: int) -> int | None:
    """Row count of `df` if it has at most `limit` rows, else None.

    Stops counting after `limit + 1` rows, so it is cheap even on a large side.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast `df` only after checking that it has at most `max_rows` rows.

    Otherwise the plain DataFrame is returned and the join shuffles.
    """
    return F.broadcast(df) if bounded_count(df, max_rows) is not None else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result whose size is bounded by parameters, checking the bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as `--py-files` does).

    Pandas UDFs defined here are pickled by reference, so executors must be
    able to import the package. It is zipped once per application on the
    driver and added with `addPyFile`, which uploads it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = tempfile.mkdtemp(prefix="marquee-pyfiles-")
    archive = os.path.join(target, "marquee.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def fresh_columns(df: DataFrame) -> DataFrame:
    """The same columns under new attribute ids, so that two plans derived
    from one DataFrame can meet in a join or cogroup without ambiguity."""
    return df.select(*[F.col(f"`{c}`").alias(c) for c in df.columns])
