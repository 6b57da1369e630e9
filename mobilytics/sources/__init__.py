"""Where tables come from and where results go: raw drops, layered tables, a table
catalog, document collections and headered CSV folders."""

from mobilytics.sources.drops import read_csv_dimension, read_csv_drop, read_feed, read_table
from mobilytics.sources.tables import (
    Layout,
    catalog_path,
    checkpoint_root,
    publish,
    read_documents,
    reopen,
    write_csv,
    write_documents,
    write_table,
)

__all__ = [
    "Layout",
    "catalog_path",
    "checkpoint_root",
    "publish",
    "read_csv_dimension",
    "read_csv_drop",
    "read_documents",
    "read_feed",
    "read_table",
    "reopen",
    "write_csv",
    "write_documents",
    "write_table",
]
