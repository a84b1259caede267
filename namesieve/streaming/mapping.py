"""Incrementally update the stored mapping from streams of listings or master list edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from namesieve.columns import KEY, NAME, NO_MATCH, TERM
from namesieve.frames import union_all
from namesieve.functions.hits import terms_or_no_match
from namesieve.functions.kernels import distinct_in_batches
from namesieve.operators.dictionary import Dictionary, EntryList
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.operators.keys import normalize_to_keys, exclude_stored_keys
from namesieve.plans.master.edits import UPSERT, edit_rejection_reason
from namesieve.sources.files import Folder
from namesieve.sources.stored import StoredTable, publish, create_working_copy
from namesieve.sources.tables import MASTER_EDITS, RETAIL, Tables
from namesieve.sources.upserts import upsert_by_key
from namesieve.streaming.batches import (
    EDIT_SCHEMA,
    LISTING_SCHEMA,
    Schedule,
    batch_number,
    replay_as_stream,
)
from namesieve.workspace import materialize_with_totals

COMPACTION_INTERVAL = 100


def start_matching(
    listings: DataFrame,
    entries: EntryList,
    mapping: StoredTable,
    schedule: Schedule,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Match each key when its first listing arrives, and append its rows to the mapping.

    The state store tracks processed keys, so no batch reads the mapping. It is seeded with the
    mapping's keys when the checkpoint is new. Restart from a new checkpoint, which is always safe,
    after another job adds keys to the mapping or removes them.

    Each batch adds small files, which are compacted every `compact_every` batches (0 to disable).
    """
    spark = listings.sparkSession
    seed_dir = Folder(spark, schedule.checkpoint) / "stored-keys"
    if not seed_dir.exists():
        publish(
            mapping.read().select(KEY).dropna().distinct(), seed_dir.name, str(seed_dir)
        )
    stored_keys = spark.readStream.schema(f"{KEY} string").parquet(str(seed_dir))
    keys = normalize_to_keys(listings.select(NAME)).mapInArrow(
        distinct_in_batches, stored_keys.schema
    )

    def match_new_keys(new_keys: DataFrame, batch_label: str) -> None:
        # Materializing commits the batch's state, even with no write or a short-circuited join.
        new_keys, totals = materialize_with_totals(new_keys, n_keys=count("*"))
        if batch_number(batch_label) == 0:
            new_keys = exclude_stored_keys(new_keys, spark.read.parquet(str(seed_dir)))
        if totals["n_keys"]:
            mapping.append(entries.mapping(new_keys), batch_label)
        if compact_every and (batch_number(batch_label) + 1) % compact_every == 0:
            mapping.compact([KEY])

    return schedule.start(keys.union(stored_keys).dropDuplicates(), match_new_keys)


def start_following_edits(
    edits: DataFrame, mapping: StoredTable, schedule: Schedule
) -> StreamingQuery:
    """Add and remove matches and no-match markers in the mapping as master list edits arrive.

    The state store holds each term's latest edit, so late-arriving older edits cannot override it.
    Applying a batch is idempotent, so the job does not need to track its writes.
    """
    valid_edits = edits.withColumnRenamed(NAME, TERM).filter(
        edit_rejection_reason().isNull()
    )
    latest_edit = F.max(struct("edited_at", "edit_id", "edit_kind"))
    statuses = valid_edits.groupBy(TERM).agg(
        (latest_edit["edit_kind"] == UPSERT).alias("listed")
    )
    return schedule.start(
        statuses, lambda df, batch_label: apply_decisions(mapping, df)
    )


def apply_decisions(mapping: StoredTable, statuses: DataFrame) -> None:
    """Update the mapping from one row per term that says whether the term is now ``listed``.

    Only listed terms missing from the mapping are matched, and only against its distinct keys.
    Terms are removed with an equi-join. If no key is affected, nothing is written.
    """
    stored = mapping.read()
    sized_statuses = materialize_with_size(statuses)
    existing = materialize_with_size(lookup(stored, sized_statuses, TERM, rescan=True))
    new_terms = sized_statuses.frame.filter("listed").join(
        existing.frame.select(TERM).distinct(), TERM, "anti"
    )
    new_terms, totals = materialize_with_totals(
        new_terms, text_bytes=F.sum(octet_length(TERM))
    )
    change_dfs = [existing.frame.filter("not listed")]
    if totals["text_bytes"]:
        added = Dictionary(new_terms, totals["text_bytes"]).matches(
            stored.select(KEY).distinct()
        )
        change_dfs.append(added.withColumn("listed", lit(True)))
    changes = materialize_with_size(union_all(change_dfs))
    keys = changes.narrowed(changes.frame.select(KEY).distinct())
    old_matches = lookup(
        stored.filter(col(TERM) != NO_MATCH), keys, KEY, "left_semi", rescan=True
    )
    removed_terms = collect_set(when(~col("listed"), col(TERM)))
    updated = (
        old_matches.unionByName(changes.frame, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(array_except(collect_set(TERM), removed_terms).alias("terms"))
    )
    upsert_by_key(
        mapping,
        updated.select(KEY, explode(terms_or_no_match(col("terms"))).alias(TERM)),
    )


def stream_incremental_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current listings into a copy of the mapping, and return the added rows."""
    tables = Tables(spark, data_dir)
    mapping = create_working_copy(tables.mapping())
    listings = replay_as_stream(tables, RETAIL, LISTING_SCHEMA)
    start_matching(
        listings, tables.entries(), mapping, Schedule.once(spark)
    ).awaitTermination()
    return exclude_stored_keys(mapping.read().dropna(subset=KEY), tables.mapping())


def stream_master_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mapping of all keys, apply the edit log as a stream, and return the result."""
    tables = Tables(spark, data_dir)
    mapping = create_working_copy(tables.dictionary().mapping(tables.keys()))
    edits = replay_as_stream(tables, MASTER_EDITS, EDIT_SCHEMA)
    start_following_edits(edits, mapping, Schedule.once(spark)).awaitTermination()
    return mapping.read()
