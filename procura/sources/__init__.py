"""Reading the purchasing tables and writing results."""

from procura.sources.schemas import SCHEMAS, TABLES
from procura.sources.tables import load_companies, load_table, load_tables

__all__ = ["SCHEMAS", "TABLES", "load_companies", "load_table", "load_tables"]
