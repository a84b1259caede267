"""Copy-on-write upserts and deletes that rewrite only the files containing affected keys.

Finding those files scans only the key columns and uses Parquet statistics for data skipping.
Rows per file are capped, so bytes written scale with the size of the change, not of the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from namesieve.columns import KEY
from namesieve.operators.joins import Measured, lookup, salted_join, total_bytes
from namesieve.settings import rows_per_file
from namesieve.sources.schemas import conform_to_schema
from namesieve.sources.stored import Transform, StoredTable
from namesieve.workspace import materialize_with_totals, write_scratch


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts and deletes by the `key` columns. Null keys never match.

    Incoming rows replace all existing rows with the same key. If `combine` is set, it receives the
    union of the matching and incoming rows and returns the rows to store.
    """

    table: StoredTable
    key: Sequence[str]
    combine: Transform | None = None

    def read(self) -> DataFrame:
        """Return the current rows, exactly as an external reader sees them."""
        return self.table.read()

    def upsert(self, updates: DataFrame, label: str | None = None) -> None:
        """Atomically upsert `updates`, skipping the write if `label` is already committed.

        The input is always evaluated, because a streaming micro-batch only commits its state then.
        Keys are broadcast only if the updates fit in one file, and are shuffled otherwise.
        """
        updates, leading_key = (
            conform_to_schema(updates, self.table.schema),
            self.key[0],
        )
        updates, stats = materialize_with_totals(
            updates,
            size=total_bytes(updates),
            n_rows=count("*"),
            ends=array(F.min(leading_key), F.max(leading_key)).cast("array<string>"),
        )
        if not stats["n_rows"]:
            if not self.table.exists():
                self.table.replace(updates)
            return
        keys = updates.select(*self.key).distinct()
        # Limit broadcasts: each join below re-collects the keys to the driver in every micro-batch.
        if stats["n_rows"] <= rows_per_file(updates.sparkSession):
            keys = Measured(updates, stats["size"]).narrowed(keys)
            join_with_keys = partial(lookup, table=keys, on=self.key, rescan=True)
        else:
            join_with_keys = partial(
                salted_join, right=write_scratch(keys), on=list(self.key)
            )
        bounds = (
            lit(bound).cast(updates.schema[leading_key].dataType)
            for bound in stats["ends"]
        )
        in_range = col(leading_key).between(*bounds)

        def filter_matched(existing_df: DataFrame) -> DataFrame:
            return join_with_keys(existing_df.filter(in_range), how="left_semi")

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            upserted_df = (
                self.combine(filter_matched(existing_df).unionByName(updates))
                if self.combine
                else updates
            )
            unchanged_df = join_with_keys(existing_df, how="left_anti")
            return unchanged_df.unionByName(upserted_df.sortWithinPartitions(*self.key))

        self.table.rewrite(filter_matched, merge_updates, stats["n_rows"], label)

    def retain(self, keys: Measured) -> None:
        """Delete rows whose key is not in `keys`, which must be distinct."""
        self.table.rewrite(
            lambda df: lookup(df, keys, self.key, "left_anti", rescan=True),
            lambda df: lookup(df, keys, self.key, "left_semi", rescan=True),
        )


def upsert_by_key(mapping: StoredTable, updates: DataFrame) -> None:
    """Upsert into the mapping, replacing all rows for each key. Empty input rewrites no files."""
    KeyedTable(mapping, [KEY]).upsert(updates)
