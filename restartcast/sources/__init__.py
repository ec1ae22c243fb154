"""Reading the reading panels and correction lists; writing forecast files."""

from restartcast.sources.panel import read_panel, read_fixes, ingest_panels, load_tables, PanelTables

__all__ = [
    "read_panel",
    "read_fixes",
    "ingest_panels",
    "load_tables",
    "PanelTables",
]
