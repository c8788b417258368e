"""Sources and sinks: declared-schema Parquet readers and result writers."""

from contrail.sources.readers import read_table, load_report, nan_to_null
from contrail.sources.schemas import SCHEMAS

__all__ = ["read_table", "load_report", "nan_to_null", "SCHEMAS"]
