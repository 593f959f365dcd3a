"""Declared schemas: landed inputs, JSON payloads and serving tables.

Inputs are read with these schemas rather than inferred ones, so a scan reads
only the named columns and a drifting file cannot change a job's types.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DateType, DecimalType,
                               DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

_FLAT_TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "boolean": BooleanType(), "double": DoubleType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
    "decimal(12,6)": DecimalType(12, 6), "array<string>": ArrayType(StringType()),
    "binary": BinaryType(),
}


def table_schema(columns: str) -> StructType:
    """A flat schema from ``"name type, name type"``; no session needed at import."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _FLAT_TYPES[kind], True))
    return StructType(fields)

# Landed inputs, one table each.
POSITION_DOCS = table_schema(
    "object_key string, captured_at timestamp, arrived_at timestamp, body string")
SERVED_POSITIONS = table_schema(
    "horario_referencia string, letreiro_completo string, codigo_linha int, "
    "sentido_operacao int, letreiro_destino string, letreiro_origem string, "
    "quantidade_veiculos int, prefixo_veiculo int, acessivel boolean, "
    "horario_localizacao timestamp_ntz, latitude_veiculo double, longitude_veiculo double, "
    "nome_arquivo string")
DAY_POSITIONS = StructType([
    StructField(f.name, LongType() if f.name in ("codigo_linha", "prefixo_veiculo") else f.dataType)
    for f in SERVED_POSITIONS.fields])
PREDICTION_REPLIES = table_schema(
    "fetch_id bigint, run_at timestamp, codigo_linha int, attempt int, requested_at timestamp, "
    "status int, error string, body string")
LINE_SEARCH_REPLIES = table_schema(
    "reply_id bigint, sweep_started_at timestamp, swept_at timestamp, term string, "
    "status int, body string")
STOP_SEARCH_REPLIES = LINE_SEARCH_REPLIES
ROUTE_STOP_REPLIES = table_schema(
    "fetch_id bigint, sweep_started_at timestamp, fetched_at timestamp, codigo_linha int, "
    "sentido int, status int, body string")
RIDERSHIP_SHEET_ROWS = table_schema(
    "file_name string, downloaded_at timestamp, row_no int, cells array<string>")
RIDERSHIP_WORKBOOKS = table_schema("file_name string, status int, bytes binary")
GTFS_FILES = table_schema("file_name string, body string")
TODO_REPLIES = table_schema(
    "reply_id bigint, url string, fetched_at timestamp, status int, body string")

POSITION_SERVICE_REPLIES = table_schema(
    "reply_id bigint, poll_at timestamp, request string, requested_at timestamp, "
    "replied_at timestamp, status int, body string")
KEYED_SERVICE_REPLIES = table_schema(
    "reply_id bigint, run_at timestamp, codigo_linha bigint, try_no int, login_status int, "
    "login_body string, status int, body string")
CATALOG_SERVICE_REPLIES = table_schema(
    "reply_id bigint, catalog string, sweep_at timestamp, request string, term string, "
    "status int, body string")
DAY_PREDICTIONS = table_schema(
    "codigo_linha bigint, codigo_parada bigint, nome_parada string, latitude_parada double, "
    "longitude_parada double, prefixo_veiculo bigint, horario_chegada string, acessivel boolean, "
    "horario_localizacao timestamp_ntz, latitude_veiculo double, longitude_veiculo double, "
    "nome_arquivo string")

INPUTS = {
    "position_service_replies": POSITION_SERVICE_REPLIES,
    "keyed_service_replies": KEYED_SERVICE_REPLIES,
    "catalog_service_replies": CATALOG_SERVICE_REPLIES,
    "day_predictions": DAY_PREDICTIONS,
    "position_docs": POSITION_DOCS,
    "served_positions": SERVED_POSITIONS,
    "day_positions": DAY_POSITIONS,
    "prediction_replies": PREDICTION_REPLIES,
    "line_search_replies": LINE_SEARCH_REPLIES,
    "stop_search_replies": STOP_SEARCH_REPLIES,
    "route_stop_replies": ROUTE_STOP_REPLIES,
    "ridership_sheet_rows": RIDERSHIP_SHEET_ROWS,
    "ridership_workbooks": RIDERSHIP_WORKBOOKS,
    "gtfs_files": GTFS_FILES,
    "todo_replies": TODO_REPLIES,
}

# Keys that a line and a vehicle of a position snapshot must have.
POSITION_LINE_KEYS = ("c", "cl", "sl", "lt0", "lt1", "qv", "vs")
POSITION_VEHICLE_KEYS = ("p", "a", "ta", "py", "px")

# Serving tables, columns in serving order.
POSITIONS_COLUMNS = [f.name for f in SERVED_POSITIONS.fields]
PREDICTIONS = table_schema(
    "codigo_linha int, codigo_parada int, nome_parada string, latitude_parada double, "
    "longitude_parada double, prefixo_veiculo int, horario_chegada string, acessivel boolean, "
    "horario_localizacao timestamp_ntz, latitude_veiculo double, longitude_veiculo double, "
    "nome_arquivo string")
PREDICTIONS_COLUMNS = [f.name for f in PREDICTIONS.fields]
LINES = table_schema("codigo_linha int, circular boolean, sentido int, letreiro string")
STOPS = table_schema(
    "codigo_parada int, nome_parada string, endereco_parada string, latitude double, "
    "longitude double")
ROUTE_STOPS = table_schema(
    "codigo_linha int, codigo_parada int, nome_parada string, latitude double, longitude double")
RIDERSHIP = table_schema(
    "data date, grupo string, lote string, empresa string, linha string, passpag int, "
    "passgra int, passtot int, letreiro string, nome_arquivo string")
TODOS = table_schema("id bigint, title string")
