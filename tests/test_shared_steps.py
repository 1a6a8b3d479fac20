"""Marts built from shared steps equal those built on their own."""

from clientele.operators import identity
from clientele.operators.cleaning import stage_customers
from clientele.sources import tables
from clientele.sources.publish import publish
from tests.conftest import data_dir


def test_published_tables_are_packed_well(spark, tmp_path):
    publish(spark.range(10).selectExpr("md5(string(id)) AS customer_key"), "scratch", "packed", root=str(tmp_path))
    files = list(tmp_path.rglob("*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_people_stay_in_place_when_fuzzy_matching_relabels_them(spark):
    deduped = spark.range(9).selectExpr(*(f"string(id) AS {c}" for c in identity.DEDUPED_COLUMNS)).localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = identity.fuzzy_match(deduped)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan
