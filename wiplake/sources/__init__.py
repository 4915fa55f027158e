"""Readers for landed tables: folder scans, schema reconciliation, lineage, object stores."""

from wiplake.sources.landing import landed_path, scan_landed, scan_table

__all__ = ["landed_path", "scan_landed", "scan_table"]
