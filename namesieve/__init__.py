"""Match messy free-text names against a master list of terms, at any scale, on Apache Spark."""

from namesieve.functions.text import to_key
from namesieve.operators.dictionary import Dictionary, EntryList
from namesieve.operators.keys import distinct_keys
from namesieve.plans.mapping.publishing import run_publish
from namesieve.plans.reports.tagging import attach_mapping
from namesieve.sources.schemas import SchemaError
from namesieve.sources.stored import bucketed_copy, mapping_table, open_table
from namesieve.sources.tables import Tables
from namesieve.sources.upserts import KeyedTable

__all__ = [
    "Dictionary",
    "EntryList",
    "KeyedTable",
    "SchemaError",
    "Tables",
    "attach_mapping",
    "bucketed_copy",
    "distinct_keys",
    "mapping_table",
    "open_table",
    "run_publish",
    "to_key",
]
