"""Readers and writers for the game store tables."""

from gamelens.sources.tables import TABLE_SCHEMAS, read_table, table_path
from gamelens.sources.csv import read_csv, cast_by_name, write_csv
from gamelens.sources.parquet import write_table, read_stored_reviews

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path", "read_csv", "cast_by_name",
           "write_csv", "write_table", "read_stored_reviews"]
