"""Loading refined layers into a relational serving database over JDBC.

The lake's Parquet serving tables are the default; these functions write the
same refined rows to a database with Spark's JDBC writer for sites that serve
dashboards from one.  Column types are declared up front, a full refresh
truncates and appends in one Spark job, and append-once first reads the file
names already loaded (a ``SELECT DISTINCT`` pushed to the database) and keeps
each file's rows in one partition, so a file is committed by one task.
Credentials come from the caller's options, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Database column types of each serving table, as the dashboards expect them.
# The names are Spark's; its dialects turn them into those of the database.
POSITIONS_DDL = ("horario_referencia VARCHAR(8), letreiro_completo STRING, codigo_linha INT, "
                 "sentido_operacao INT, letreiro_destino STRING, letreiro_origem STRING, "
                 "quantidade_veiculos INT, prefixo_veiculo INT, acessivel BOOLEAN, "
                 "horario_localizacao TIMESTAMP_NTZ, latitude_veiculo DOUBLE, "
                 "longitude_veiculo DOUBLE, nome_arquivo STRING")
RIDERSHIP_DDL = ("data DATE, grupo VARCHAR(100), lote VARCHAR(50), empresa VARCHAR(100), "
                 "linha VARCHAR(100), passpag INT, passgra INT, passtot INT, "
                 "letreiro VARCHAR(100), nome_arquivo STRING")


def _writer(df: DataFrame, options: dict[str, str], column_types: str | None):
    writer = df.write.format("jdbc").options(**options)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    return writer


def full_refresh(df: DataFrame, options: dict[str, str], column_types: str | None = None,
                 batch_size: int = 10_000) -> None:
    """Replace every row of the table (created with ``column_types`` if absent).

    ``truncate`` keeps the table definition and grants; rows are validated
    and materialised by the caller before this runs.
    """
    (_writer(df, options, column_types).option("truncate", "true")
     .option("batchsize", batch_size).mode("overwrite").save())


def loaded_names(spark: SparkSession, options: dict[str, str], key: str = "nome_arquivo",
                 schema: StructType | None = None) -> DataFrame:
    """Distinct file names already in the table, computed by the database."""
    query = f"SELECT DISTINCT {key} FROM {options['dbtable']}"
    opts = {k: v for k, v in options.items() if k != "dbtable"}
    reader = spark.read.format("jdbc").options(**opts).option("query", query)
    return reader.schema(schema).load() if schema else reader.load()


def append_once(df: DataFrame, options: dict[str, str], key: str = "nome_arquivo",
                column_types: str | None = None, partitions: int = 8) -> None:
    """Append the rows of files not yet loaded.

    Rows are repartitioned by file name so each file is written by one task;
    Spark's JDBC writer commits per partition, so a file is never split
    between two tasks' commits.
    """
    spark = df.sparkSession
    new = df.join(loaded_names(spark, options, key), key, "left_anti")
    _writer(new.repartition(partitions, key), options, column_types).mode("append").save()
