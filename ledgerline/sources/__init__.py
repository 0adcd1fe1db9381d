"""Table readers with declared schemas, and sinks that never overwrite an input."""

from ledgerline.sources.tables import DOMAIN_TABLES, SCHEMAS, Tables, read_table

__all__ = ["DOMAIN_TABLES", "SCHEMAS", "Tables", "read_table"]
