"""Reading and writing at the edges: landed frames, topics (Kafka or a file stand-in), SQL tables
over JDBC, and the Parquet tables of a data folder."""

from candlewick.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
