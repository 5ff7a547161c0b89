"""Raw table schemas, readers and sinks."""

from funnelworks.sources.schemas import RAW_SCHEMAS
from funnelworks.sources.tables import read_raw, RawTables
from funnelworks.sources.sinks import publish, write_table, table_location, work_dir

__all__ = ["RAW_SCHEMAS", "read_raw", "RawTables", "publish", "write_table", "table_location", "work_dir"]
