"""Sources: declared schemas and table readers."""

from odoflow.sources.tables import TableSource, open_source

__all__ = ["TableSource", "open_source"]
