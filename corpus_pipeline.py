"""Clean and tokenize a corpus in five stages, each reading the previous stage's persisted output.

``sf_dir`` is a directory containing the tables described in `namesieve.llm.jobs`. Every stage
handles null, empty and very long texts, null and duplicate ids, extra columns, and empty input. All
stages except the last preserve their input columns.

Line deduplication runs before document deduplication, so a multi-line near duplicate reaches the
third stage with only its changed lines. It no longer resembles the original and is therefore kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from namesieve.llm.batches import use_small_batches
from namesieve.llm.byte_bpe import ByteBpe, read_ranks
from namesieve.llm.decontamination import drop_contaminated
from namesieve.llm.documents import DOC_ID, TEXT
from namesieve.llm.jobs import (
    BYTE_RANKS,
    read_table,
    get_tokenizer_path,
    toxicity_model,
)
from namesieve.llm.line_runs import drop_repeated_lines
from namesieve.llm.simhash import drop_near_duplicates
from namesieve.llm.toxicity import drop_toxic
from namesieve.workspace import write_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity >= 0.7, based on the labels in `sf_dir`. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents this empties.

    Null and already empty texts are kept, and duplicate rows are treated identically. ``n_chars``
    is recomputed if present.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length(TEXT).cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts without words form one group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count, token ids (none for null text) and decoded-bytes SHA-256."""
    use_small_batches(spark)
    encoded_df = ByteBpe(spark, read_ranks(get_tokenizer_path(BYTE_RANKS))).round_trip(
        docs
    )
    return encoded_df.select(
        DOC_ID,
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return docs
