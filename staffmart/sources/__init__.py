"""Source schemas, the typed loader and the versioned table store."""

from staffmart.sources.loader import (
    Model,
    SchemaMismatch,
    ingest_report,
    load_model,
    model_from_frames,
    read_table,
)
from staffmart.sources.schema import SCHEMAS, SOURCE_TABLES
from staffmart.sources.store import TableStore, new_run_id

__all__ = [
    "Model",
    "SCHEMAS",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "TableStore",
    "ingest_report",
    "load_model",
    "model_from_frames",
    "new_run_id",
    "read_table",
]
