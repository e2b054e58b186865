"""Readers and writers for tables and text files."""

from poilens.sources.tables import load_table
from poilens.sources.files import (
    read_pois, write_pois, read_points, write_points, read_point_text,
    read_name_list, write_name_list,
)

__all__ = [
    "load_table", "read_pois", "write_pois", "read_points", "write_points",
    "read_point_text", "read_name_list", "write_name_list",
]
