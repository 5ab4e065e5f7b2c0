"""Shared boosting fits, versioned tables and stored results."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from cropcast.sources.versions import fingerprint, read_version, remembered, versions, write_version


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(1)
    x = rng.random((300, 4))
    rows = [(i, i // 60, v.tolist(), float(8 * v[0] + 4 * v[1] * v[2])) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "position int, fold int, x array<double>, label double").repartition(4).cache()


def test_a_broken_write_leaves_the_last_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_version(spark, path) is None
    write_version(spark.range(3), path)
    fails = F.udf(lambda i: 1 // (i - 1), "long")
    with pytest.raises(Exception):
        write_version(spark.range(3).select(fails("id").alias("id")), path)
    assert read_version(spark, path).count() == 3 and versions(spark, path).count() == 1
    # A new version may be made from the one before.
    write_version(read_version(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in read_version(spark, path).collect()) == [1, 2]


def test_results_are_kept_for_equal_rows_only(spark):
    rows = spark.range(5).withColumn("v", F.rand())
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    key = fingerprint(rows, "setting")
    assert key == fingerprint(rows.repartition(3), "setting") != fingerprint(rows, "other")
    assert key != fingerprint(rows.where("id < 4"), "setting")
    assert remembered(spark, "test", key, lambda: rows).count() == remembered(spark, "test", key, lambda: 1 / 0).count() == 5
