"""Test the lookup join strategy for probabilistic linkage."""

import random

import pytest
from pyspark.sql.functions import col, lit
from surveil.operators.skew import Lookup
from tests.support import get_physical_plan


@pytest.mark.parametrize("counts", [None, "n"])
def test_large_compressible_lookup_is_not_broadcast(spark, counts):
    lookup = Lookup(
        spark.range(20_000).withColumns({"n": lit(1), "text": lit("x" * 1_000)}), ["id"]
    )
    df = spark.range(10**8).withColumn("row_no", col("id"))
    assert "Broadcast" not in get_physical_plan(
        lookup.join(df, spread_by="row_no", counts=counts)
    )
