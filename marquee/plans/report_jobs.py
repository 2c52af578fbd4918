"""Jobs over cluster labels stored by an earlier clustering run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import labels as lab
from marquee.operators import reports
from marquee.plans.inputs import catalog, core_inputs
from marquee.runtime import scratch_path
from marquee.sources import storage
from marquee.sources.exports import read_table


def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_labels")


def label_attachment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog title with its stored cluster label, or null."""
    return lab.attach_labels(catalog(spark, tables_dir), _prior(spark, tables_dir))


def labelled_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles that carry a stored label."""
    return lab.labelled_titles(catalog(spark, tables_dir), _prior(spark, tables_dir))


def unlabelled_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows without a label."""
    titles = catalog(spark, tables_dir)  # the titles that have features
    return lab.unlabelled_titles(titles, titles, _prior(spark, tables_dir))


def label_alignment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts showing whether every feature row has a label."""
    titles = catalog(spark, tables_dir)  # the titles that have features
    return lab.alignment_report(titles, titles, _prior(spark, tables_dir))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled titles per cluster, largest first."""
    return reports.cluster_sizes(lab.labelled_titles(catalog(spark, tables_dir), _prior(spark, tables_dir)))


def _labelled_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = core_inputs(spark, tables_dir)
    labelled = lab.labelled_titles(inp.catalog, _prior(spark, tables_dir))
    return reports.cluster_means(labelled, inp.features, inp.space.names)


def cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cluster's titles having each core feature."""
    return _labelled_means(spark, tables_dir)


def cluster_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each cluster's twelve features with the highest mean, also written as a
    CSV report."""
    profiles = reports.cluster_profiles(_labelled_means(spark, tables_dir))
    return storage.reported(profiles, out_dir or scratch_path(spark, "reports"), "cluster_summary")


def cluster_examples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first ten titles of each cluster in key order, also written as a CSV
    report."""
    examples = reports.cluster_examples(labelled_titles(spark, tables_dir))
    return storage.reported(examples, out_dir or scratch_path(spark, "reports"), "cluster_examples")
