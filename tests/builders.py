"""Small hand-built recruiting tables for edge-case tests.

All rows are made up for the tests.  Tables not given are empty, with their
declared schemas.
"""

from __future__ import annotations

import datetime as dt

from staffmart.sources.loader import model_from_frames
from staffmart.sources.schema import SCHEMAS, SOURCE_TABLES


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def model(spark, **tables):
    frames = {}
    for name in dict.fromkeys((*SOURCE_TABLES, *tables)):
        rows = tables.get(name, [])
        schema = SCHEMAS[name]
        full = []
        for r in rows:
            if isinstance(r, dict):
                full.append(tuple(r.get(f.name) for f in schema.fields))
            else:
                full.append(tuple(r) + (None,) * (len(schema.fields) - len(r)))
        frames[name] = spark.createDataFrame(full, schema)
    return model_from_frames(spark, frames)
