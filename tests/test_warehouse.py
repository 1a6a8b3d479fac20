"""Rebuilding converges and exports read back to the published marts."""

from clientele.plans import warehouse
from clientele.sources.csv import read_export
from tests.compare import rows_of
from tests.conftest import data_dir


def test_rebuild_twice_and_export_round_trip(spark):
    folder = data_dir("sf0.001")
    first = {r["relation"]: r["row_count"] for r in warehouse.rebuild_warehouse(spark, folder).collect()}
    rfm_before = spark.table("warehouse.rfm").collect()
    exported = {r["mart"]: r["row_count"] for r in warehouse.export_marts_csv(spark, folder).collect()}
    second = {r: spark.table(f"warehouse.{r}").count() for r in first}
    assert list(first) == warehouse.RELATIONS and first == second
    assert rows_of(spark.table("warehouse.rfm").collect()) == rows_of(rfm_before)
    for mart in warehouse.MARTS:
        table = spark.table(f"warehouse.{mart}")
        location = spark.sql(f"DESCRIBE TABLE EXTENDED exports.{mart}").filter("col_name = 'Location'").first()[1]
        back = read_export(spark, location, table.schema)
        assert exported[mart] == table.count()
        assert rows_of(back.collect()) == rows_of(table.collect()), mart
