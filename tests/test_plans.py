"""Physical plans: top-k stays per partition, no cartesian products, no
Python in catalog building and encoding."""

from __future__ import annotations

import pytest

from marquee.config import ClusterConfig
from marquee.operators.clustering import fit_clusters
from marquee.plans.inputs import catalog, core_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_and_features_stay_in_the_jvm(spark, sf0001):
    for df in (catalog(spark, sf0001), core_inputs(spark, sf0001).features):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_catalog_reads_only_needed_columns(spark, sf0001):
    plan = _plan(catalog(spark, sf0001))
    assert "description" not in plan and "director" not in plan


def test_unknown_method_is_an_error(spark, sf0001):
    inp = core_inputs(spark, sf0001)
    with pytest.raises(ValueError, match="unknown clustering method"):
        fit_clusters(inp.features, inp.space.names, ClusterConfig(method="spectral"))


def test_agglomerative_method(spark, sf0001):
    inp = core_inputs(spark, sf0001)
    res = fit_clusters(inp.features, inp.space.names, ClusterConfig(method="agglom", k=5), score=True)
    labels = res.labels.collect()
    assert len(labels) == inp.features.count()
    assert len({r["cluster"] for r in labels}) == 5
    assert res.silhouette is not None and -1.0 <= res.silhouette <= 1.0
