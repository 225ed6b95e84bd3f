"""Readers and writers at the edges of the library."""
from tickforge.sources.tables import read_table, table_path
