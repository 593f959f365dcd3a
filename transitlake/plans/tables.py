"""The serving tables as tables of Spark's catalog, for users who query them by name.

Each table is created with its declared columns if it is absent.  A stored table with other
columns is an error, found before any table is loaded, and stays as it is.  Catalogue tables are
replaced by each refresh; the others take each source file once, so a second run changes nothing.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake import schemas
from transitlake.plans import catalog, jobs, positions, predictions, ridership
from transitlake.plans.lake import Lake, ServingTable
from transitlake.sources import read_input

POSITIONS, PREDICTIONS, RIDERSHIP = "tb_buscar_posicao", "tb_buscar_previsao_linha", "tb_pass_transportados"
LINES, STOPS, ROUTE_STOPS = "tb_linhas", "tb_paradas", "tb_paradasporlinhas"
TABLES: dict[str, StructType] = {
    POSITIONS: schemas.SERVED_POSITIONS, PREDICTIONS: schemas.PREDICTIONS, LINES: schemas.LINES,
    STOPS: schemas.STOPS, ROUTE_STOPS: schemas.ROUTE_STOPS, RIDERSHIP: schemas.RIDERSHIP}


class DriftedTableError(ValueError):
    """A stored table has other columns than declared."""


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class CatalogTables:
    """Tables of one catalog schema, with their files under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure(self, tables: dict[str, StructType]) -> None:
        """Create what is absent; raise ``DriftedTableError`` if a table has other columns."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.database}`")
        for table, schema in tables.items():
            columns = ", ".join(f"`{name}` {kind}" for name, kind in _columns(schema))
            path = f"{self.root}/{table}".replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet LOCATION '{path}'")
        for table, schema in tables.items():
            stored = _columns(self.read(table).schema)
            if stored != _columns(schema):
                raise DriftedTableError(f"{self.name(table)} has the columns {stored}, not {_columns(schema)}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def append_files(self, table: str, rows: DataFrame, key: str = "nome_arquivo") -> None:
        """Append the rows of files that the table does not hold; those without a name count as one file."""
        held = self.read(table).select(F.col(key).alias("held")).distinct()
        new = rows.join(held, F.col(key).eqNullSafe(F.col("held")), "left_anti")
        new.select(*self.read(table).columns).write.insertInto(self.name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Let ``rows`` stand for the whole table."""
        rows.select(*self.read(table).columns).write.insertInto(self.name(table), overwrite=True)

    def describe(self, tables: dict[str, StructType]) -> DataFrame:
        """One row per column: table, position, name, type, rows of the table and rows with a value."""
        return functools.reduce(DataFrame.union, [self._described(table) for table in tables])

    def _described(self, table: str) -> DataFrame:
        stored = self.read(table)
        filled = [F.count(F.col(f"`{c}`")).alias(f"filled_{k}") for k, c in enumerate(stored.columns)]
        cells = F.array(*[
            F.struct(F.lit(k + 1).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                     F.col("rows"), F.col(f"filled_{k}").alias("filled"))
            for k, (name, kind) in enumerate(_columns(stored.schema))])
        return stored.agg(F.count("*").alias("rows"), *filled).select(
            F.lit(table).alias("table_name"), F.inline(cells))


def load_serving_tables(tables: CatalogTables, inputs: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Create all six tables, run the job of each, and describe what is stored.

    ``inputs`` holds the landed tables by name.  Rows come from the lake's own serving tables and
    not from what a job has just added, so a run that stopped before a table had its rows is made
    good by the next one.
    """
    spark = tables.spark
    tables.ensure(TABLES)
    served = inputs["served_positions"]
    jobs.run_positions_job(spark, inputs["position_docs"], lake, prior_served=served)
    jobs.run_predictions_job(spark, inputs["prediction_replies"], lake)
    jobs.run_ridership_job(spark, inputs["ridership_sheet_rows"], lake)
    tables.append_files(POSITIONS, served)
    for table, area in ((POSITIONS, "positions"), (PREDICTIONS, "predictions"), (RIDERSHIP, "ridership")):
        tables.append_files(table, ServingTable(spark, lake.path("serving", area), TABLES[table]).read())
    tables.replace(LINES, jobs.run_lines_job(spark, inputs["line_search_replies"], lake))
    tables.replace(STOPS, jobs.run_stops_job(spark, inputs["stop_search_replies"], lake))
    tables.replace(ROUTE_STOPS, jobs.run_route_stops_job(spark, inputs["route_stop_replies"], lake))
    return tables.describe(TABLES)


def serving_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the six serving tables in the catalog, and describe their columns.

    Each call uses a catalog schema of its own, named after its new lake.
    """
    lake = Lake.fresh(spark, "serving-tables")
    names = ("served_positions", "prediction_replies", "ridership_sheet_rows", "line_search_replies",
             "stop_search_replies", "route_stop_replies")
    inputs = {name: read_input(spark, data_dir, name) for name in names}
    inputs["position_docs"] = read_input(spark, data_dir, "position_docs", with_row_id=True)
    database = lake.root.rsplit("/", 1)[-1].replace("-", "_")
    return load_serving_tables(CatalogTables(spark, database, lake.path("serving", "catalog")), inputs, lake)


def _described_sql(table: str, rows: str) -> str:
    """A statement that describes the rows of another statement as ``CatalogTables.describe`` does."""
    cells = ", ".join(
        f"{{'position': {k}, 'column_name': '{name}', 'data_type': '{kind}', 'rows': count(*), 'filled': count({name})}}"
        for k, (name, kind) in enumerate(_columns(TABLES[table]), 1))
    return (f"SELECT table_name, unnest(cells, recursive := true) FROM "
            f"(SELECT '{table}' AS table_name, [{cells}] AS cells FROM ({rows}))")


# What the six tables hold, from the statements that state each job's rows.
SERVING_TABLES_SQL = " UNION ALL ".join(_described_sql(table, rows) for table, rows in {
    POSITIONS: f"SELECT * FROM served_positions UNION ALL BY NAME SELECT * FROM ({positions.JOB_SQL})",
    PREDICTIONS: predictions.FLATTEN_SQL, LINES: catalog.LINES_ROWS_SQL, STOPS: catalog.STOPS_ROWS_SQL,
    ROUTE_STOPS: catalog.ROUTE_STOPS_ROWS_SQL, RIDERSHIP: ridership.ROWS_SQL}.items())
