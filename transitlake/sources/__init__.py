"""Readers for landed tables, CSV layers, REST replies and workbooks."""

from transitlake.sources.tables import read_input

__all__ = ["read_input"]
