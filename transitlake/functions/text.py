"""Small string rules shared by several datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_sign_concat(first: Column, second: Column) -> Column:
    """Route sign from its two parts joined by a comma; null parts are skipped."""
    return F.concat_ws(",", first, second)


def route_sign_prefix(line: Column) -> Column:
    """Route sign of a ridership row: the first six characters, untrimmed."""
    return F.substring(line, 1, 6)


def base_name(path: Column) -> Column:
    """Last segment of a slash-separated object key."""
    return F.substring_index(path, "/", -1)


def replace_extension(name: Column, old: str, new: str) -> Column:
    """Swap a final extension (``.json`` -> ``.parquet``); other names unchanged."""
    return F.regexp_replace(name, "\\" + old + r"\z", new)


def url_spaces(name: Column) -> Column:
    """Encode each space as %20 and nothing else, as the download site expects."""
    return F.replace(name, F.lit(" "), F.lit("%20"))
