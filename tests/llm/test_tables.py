"""Test that the salted join matches a plain left join while spreading a skewed key across partitions."""

from pyspark.sql import functions as F

from auscult.llm.tables import salted_left_join
from auscult.session import defaults
from tests.llm.brute_force import as_multiset


def test_salted_join_spreads_skewed_key_and_keeps_null_and_unmatched_keys(
    spark, many_ranges
):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    base = spark.range(4_000).selectExpr("nullif(id, 2) AS row_id", key_expr)
    left = base.union(base.where("row_id < 10"))
    right = spark.range(3_000).selectExpr("id AS key", "-id AS value")
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_left_join(left, right, "key", "row_id")
        assert as_multiset(joined) == as_multiset(left.join(right, "key", "left"))
        joined_pdf = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert joined_pdf["task"].value_counts().max() < len(joined_pdf) / 5
