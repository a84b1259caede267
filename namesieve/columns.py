"""Column names and sentinel values shared by all jobs.

A *name* is free text as entered by a store, a *key* is a normalized name, a *term* is an entry in
the master list, and the *mapping* stores each key with the terms it contains.
"""

# Source tables hold raw names under the same column name that the mapping uses for keys.
NAME = "strain"
KEY = "strain"

# Column for the raw name in results that also include its key.
RAW_NAME = "raw_name"
TERM = "master_strain"
SOURCE = "source"

# Sentinel stored in place of a term when a key was processed but matched nothing.
NO_MATCH = ""

MAPPING_SCHEMA = f"{KEY} string, {TERM} string"
