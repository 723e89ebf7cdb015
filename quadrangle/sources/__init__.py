"""Table schemas, raw scans and the campus catalog."""

from quadrangle.sources.tables import read_raw, table_path

__all__ = ["read_raw", "table_path"]
