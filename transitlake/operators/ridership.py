"""Monthly ridership sheets: bind rows to header names, validate, type.

A decoded workbook is a list of rows of cell text; row 3 holds the header and
column order differs between files, so every data row is bound to header
names through its file's header (a one-row-per-file table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import replace_extension, route_sign_prefix

HEADER_ROW = 3
# Header names of the sheet and the bound column each feeds.
SHEET_COLUMNS = {
    "Data": "data",
    "Grupo": "grupo",
    "Lote": "lote",
    "Empresa": "empresa",
    "Linha": "linha",
    "Passageiros Pagantes": "passageiros_pagantes",
    "Passageiros Com Gratuidade": "passageiros_com_gratuidade",
    "Tot Passageiros Transportados": "tot_passageiros_transportados",
}
COUNT_COLUMNS = ("passageiros_pagantes", "passageiros_com_gratuidade",
                 "tot_passageiros_transportados")
# Longest text the serving table accepts per column, in characters.
TEXT_LIMITS = {"lote": 50, "grupo": 100, "empresa": 100, "linha": 100}
# Month names used in the published file names, January to December.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]
FILE_NAME_PATTERN = r"^Consolidado (\d{2})-([^-]+)-(\d{4})\.xls\z"


def latest_downloads(rows: DataFrame) -> DataFrame:
    """Rows of each file's latest download only."""
    latest = rows.groupBy("file_name").agg(F.max("downloaded_at").alias("downloaded_at"))
    return rows.join(latest, ["file_name", "downloaded_at"], "left_semi")


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*\z")


def bind_rows(rows: DataFrame) -> DataFrame:
    """Bind each data row of the latest download to its header names, as text.

    Header cells are trimmed; an extra column is ignored and a missing one
    gives null.  Rows whose cells are all blank are skipped.
    """
    latest = latest_downloads(rows)
    headers = (latest.where(F.col("row_no") == HEADER_ROW)
               .select("file_name", F.transform("cells", lambda c: F.trim(c)).alias("header")))
    data = latest.where((F.col("row_no") > HEADER_ROW)
                        & ~F.forall("cells", lambda c: _blank(c)))
    bound = data.join(headers, "file_name")
    cells = []
    for header, name in SHEET_COLUMNS.items():
        pos = F.array_position("header", header).cast("int")
        cells.append(F.when(pos > 0, F.try_element_at("cells", pos)).alias(name))
    return bound.select("file_name", "downloaded_at", "row_no", *cells)


def _count_value(c: Column) -> Column:
    digits = F.regexp_extract(c, r"^(\d+)(\.0)?\z", 1)
    return F.when(c.rlike(r"^\d+(\.0)?\z"), digits.try_cast("int"))


def _date_value(c: Column) -> Column:
    return F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_date(c, "dd/MM/yyyy"))


def conform_errors(bound: DataFrame) -> DataFrame:
    """One row per cell breaking a serving-table rule, with its reason."""
    checks = []
    data = F.col("data")
    checks.append(F.struct(F.lit("Data").alias("column_name"), data.alias("value"),
                           F.when(~_blank(data) & _date_value(data).isNull(),
                                  "bad_date").alias("reason")))
    header_of = {v: k for k, v in SHEET_COLUMNS.items()}
    for name in COUNT_COLUMNS:
        c = F.col(name)
        checks.append(F.struct(F.lit(header_of[name]).alias("column_name"), c.alias("value"),
                               F.when(~_blank(c) & _count_value(c).isNull(),
                                      "bad_integer").alias("reason")))
    for name, limit in TEXT_LIMITS.items():
        c = F.col(name)
        checks.append(F.struct(F.lit(header_of[name]).alias("column_name"), c.alias("value"),
                               F.when(F.length(c) > limit, "too_long").alias("reason")))
    ids = [c for c in ("file_name", "downloaded_at", "row_no") if c in bound.columns]
    exploded = bound.select(*ids, F.explode(F.array(*checks)).alias("check"))
    return (exploded.where(F.col("check.reason").isNotNull())
            .select(*ids, "check.column_name", "check.value", "check.reason"))


def rejected_files(errors: DataFrame) -> DataFrame:
    """Files with at least one bad cell, with bad rows, bad cells and reasons."""
    return (errors.groupBy("file_name", "downloaded_at")
            .agg(F.count_distinct("row_no").cast("int").alias("bad_rows"),
                 F.count(F.lit(1)).cast("int").alias("bad_cells"),
                 F.array_sort(F.collect_set("reason")).alias("reasons")))


def typed_rows(bound: DataFrame) -> DataFrame:
    """Typed serving rows; blanks become null, the total is copied as given."""
    return bound.select(
        "file_name", "row_no",
        F.when(~_blank(F.col("data")), _date_value(F.col("data"))).alias("data"),
        "grupo", "lote", "empresa", "linha",
        _count_value(F.col("passageiros_pagantes")).alias("passpag"),
        _count_value(F.col("passageiros_com_gratuidade")).alias("passgra"),
        _count_value(F.col("tot_passageiros_transportados")).alias("passtot"),
        route_sign_prefix(F.col("linha")).alias("letreiro"),
        replace_extension(F.col("file_name"), ".xls", ".parquet").alias("nome_arquivo"))


def accepted_rows(bound: DataFrame) -> DataFrame:
    """Typed rows of files with no bad cell; a file is loaded whole or not at all."""
    bad = conform_errors(bound).select("file_name").distinct()
    return typed_rows(bound.join(bad, "file_name", "left_anti"))


def monthly_by_operator(bound: DataFrame) -> DataFrame:
    """Passengers per year, month and operator, judging rows one by one."""
    typed = typed_rows(bound).where(F.col("data").isNotNull())
    return (typed.groupBy(F.year("data").alias("ano"), F.month("data").alias("mes"), "empresa")
            .agg(F.count_distinct("linha").alias("lines"),
                 F.count_distinct("data").alias("days"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("passpag").alias("passpag"),
                 F.sum("passgra").alias("passgra"),
                 F.sum("passtot").alias("passtot")))


def total_mismatch(bound: DataFrame) -> DataFrame:
    """Rows whose total differs from paying plus free passengers."""
    t = typed_rows(bound)
    diff = F.col("passtot").cast("bigint") - F.col("passpag") - F.col("passgra")
    return (t.where(F.col("passpag").isNotNull() & F.col("passgra").isNotNull()
                    & F.col("passtot").isNotNull() & (diff != 0))
            .select("file_name", "row_no", "linha", "passpag", "passgra", "passtot",
                    diff.cast("int").alias("difference")))


def parse_file_names(rows: DataFrame) -> DataFrame:
    """Year, month and month name of each file name, with its download history."""
    name = F.col("file_name")
    ok = name.rlike(FILE_NAME_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(name, FILE_NAME_PATTERN, i))

    return (rows.groupBy("file_name")
            .agg(F.count_distinct("downloaded_at").cast("int").alias("downloads"),
                 F.max("downloaded_at").alias("latest_download"))
            .select("file_name",
                    part(3).cast("int").alias("ano"), part(1).cast("int").alias("mes"),
                    part(2).alias("month_name"),
                    replace_extension(name, ".xls", ".parquet").alias("nome_arquivo"),
                    "downloads", "latest_download"))


def month_name(month: Column) -> Column:
    """Portuguese month name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)


def expected_file_name(year: Column, month: Column) -> Column:
    """Published file name of a year and month."""
    return F.format_string("Consolidado %02d-%s-%04d.xls", month, month_name(month), year)


def daily_riders(typed: DataFrame) -> DataFrame:
    """Passengers per day and route sign (``data``, ``letreiro``, ``passengers``), where both are known."""
    return (typed.select("data", F.substring("linha", 1, 6).alias("letreiro"), "passtot").dropna()
            .groupBy("data", "letreiro").agg(F.sum("passtot").cast("bigint").alias("passengers")))


def forecast_latest_month(daily: DataFrame) -> DataFrame:
    """Forecast each route sign's passengers for the days of the latest month from all earlier days.

    Ridership follows the days of the week, so the forecast is the sign's median on that day of the
    week.  A sign that was never seen on it takes its median over all days.  Signs that are new in
    the latest month have no forecast.
    """
    month, weekday = F.trunc("data", "month"), F.dayofweek("data").alias("weekday")
    latest = daily.agg(F.max(month)).first()[0]
    earlier = daily.where(F.col("data") < F.lit(latest)).select("letreiro", weekday, "passengers")
    usual = earlier.groupBy("letreiro").agg(F.median("passengers").alias("usual"))
    on_weekday = earlier.groupBy("letreiro", "weekday").agg(F.median("passengers").alias("on_weekday"))
    return (daily.where(F.col("data") >= F.lit(latest)).withColumn("weekday", F.dayofweek("data"))
            .join(usual, "letreiro").join(on_weekday, ["letreiro", "weekday"], "left")
            .select("data", "letreiro", "passengers",
                    F.greatest(F.lit(0.0), F.coalesce("on_weekday", "usual")).alias("forecast")))
