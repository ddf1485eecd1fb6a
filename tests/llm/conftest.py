from __future__ import annotations

import pytest


@pytest.fixture(scope="package", autouse=True)
def small_shuffles(spark):
    """Use fewer shuffle partitions, since the test tables in this package are tiny."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
