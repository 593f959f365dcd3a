"""Serving tables in the catalog: reruns, and tables that have drifted."""

import pytest

from tests.conftest import rows_of
from transitlake.plans import tables
from transitlake.plans.lake import Lake
from transitlake.schemas import table_schema
from transitlake.sources import read_input


@pytest.fixture
def catalog(spark):
    lake = Lake.fresh(spark, "test-catalog")
    return tables.CatalogTables(spark, lake.root.rsplit("/", 1)[-1].replace("-", "_"), lake.path("serving", "catalog"))


def test_a_second_run_changes_nothing(spark, small_dir, catalog):
    names = ("served_positions", "prediction_replies", "ridership_sheet_rows", "line_search_replies",
             "stop_search_replies", "route_stop_replies", "position_docs")
    inputs = {name: read_input(spark, small_dir, name) for name in names}
    lake = Lake.fresh(spark, "test-serving-tables")
    first = rows_of(tables.load_serving_tables(catalog, inputs, lake))
    before = {table: rows_of(catalog.read(table)) for table in tables.TABLES}
    assert rows_of(tables.load_serving_tables(catalog, inputs, lake)) == first
    assert {table: rows_of(catalog.read(table)) for table in tables.TABLES} == before
    assert all(before.values())


def test_a_drifted_table_is_an_error_and_stays(spark, catalog):
    declared, drifted = table_schema("codigo int, nome string"), table_schema("codigo bigint, nome string")
    catalog.ensure({"t": declared})
    catalog.append_files("t", spark.createDataFrame([(1, "a"), (2, None)], declared), key="nome")
    catalog.append_files("t", spark.createDataFrame([(3, "a"), (4, None), (5, "b")], declared), key="nome")
    with pytest.raises(tables.DriftedTableError, match="bigint"):
        catalog.ensure({"new": declared, "t": drifted})
    with pytest.raises(tables.DriftedTableError):
        catalog.ensure({"t": table_schema("nome string, codigo int")})
    assert rows_of(catalog.read("t")) == [(1, "a"), (2, None), (5, "b")]


def test_empty_tables_are_described(spark, catalog):
    declared = {"t": table_schema("codigo int, nome string")}
    catalog.ensure(declared)
    assert rows_of(catalog.describe(declared)) == [("t", 1, "codigo", "int", 0, 0), ("t", 2, "nome", "string", 0, 0)]
