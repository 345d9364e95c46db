"""Source tables: schemas, readers, the calendar and workbook ingestion."""

from taskpulse.sources.calendar import dim_dates
from taskpulse.sources.readers import read_source, read_sources, source_path, try_read_source
from taskpulse.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS

__all__ = [
    "SOURCE_KEYS",
    "SOURCE_SCHEMAS",
    "dim_dates",
    "read_source",
    "read_sources",
    "source_path",
    "try_read_source",
]
