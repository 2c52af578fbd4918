"""The wide feature matrix stores and reads back, and year texts follow their rule."""

from __future__ import annotations

import os

from marquee.functions.text import coerce_year
from marquee.operators.encoders import from_wide, wide_columns, wide_form


def test_wide_matrix_with_names_that_differ_in_case(spark, workdir):
    names = ["Type_Movie", "Type_movie", "Type_movie~2"]
    assert len({c.lower() for c in wide_columns(names).values()}) == 3
    rows = [("a", ["Type_Movie"], 1), ("b", ["Type_movie", "Type_movie~2"], 2), ("c", [], 0)]
    features = spark.createDataFrame(rows, "title_id string, active array<string>, n_active int")
    path = os.path.join(workdir, "wide")
    wide_form(features, names).write.parquet(path)
    back = from_wide(spark.read.parquet(path), names).orderBy("title_id")
    assert [tuple(r) for r in back.collect()] == rows


def test_point_without_digits_is_no_year(spark):
    years = spark.createDataFrame([("2019.",), ("2019.0",)], "y string").select(coerce_year("y").alias("y"))
    assert [r["y"] for r in years.collect()] == [None, 2019]
