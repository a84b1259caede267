"""Jobs that run the corpus operators on a data directory and return one compact row per document.

The directory contains ``documents.parquet`` (doc_id, text), ``labels.parquet`` (doc_id, quality,
toxic) and ``benchmark.parquet`` (item_id, text). Large outputs are reduced to digests, which can be
compared across runs or implementations.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from namesieve.llm import quality, toxicity
from namesieve.llm.alignment import Alignment
from namesieve.llm.batches import use_small_batches
from namesieve.llm.byte_bpe import ByteBpe, read_ranks
from namesieve.llm.decontamination import find_contamination
from namesieve.llm.documents import DOC_ID
from namesieve.llm.exact_copies import find_exact_duplicates
from namesieve.llm.line_runs import find_repeated_lines
from namesieve.llm.pseudonyms import pseudonymize
from namesieve.llm.resampling import compute_importance_weights, resample
from namesieve.llm.sentence_piece import SentencePiece
from namesieve.llm.simhash import find_near_duplicates
from namesieve.llm.token_store import TokenStore
from namesieve.workspace import new_scratch_path, write_scratch

PSEUDONYM_SECRET_CONF = "spark.namesieve.pseudonymSecret"
PSEUDONYM_SECRET_ENV_VAR = "NAMESIEVE_PSEUDONYM_SECRET"

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

# DuckDB SQL equivalent of `benchmark_overlap`.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id, n, array_to_string(words[i:i + n - 1], ' ') AS phrase
    FROM (SELECT id, words, least(len(words), 10) AS n, unnest(range(1, len(words) - n + 2)) AS i
          FROM texts WHERE is_item AND len(words) > 0)
), places AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT n) FROM windows)) AS n
          FROM texts WHERE NOT is_item)
), hits AS (
    SELECT places.id, windows.id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM places JOIN windows USING (n, phrase)
), word_sets AS (
    SELECT DISTINCT list_sort(list_distinct(string_split(phrase, ' '))) AS terms FROM windows
), stretches AS (
    SELECT id, place, ahead[1:list_max([list_position(ahead, term) FOR term IN terms])] AS stretch
    FROM (SELECT id, unnest(range(1, len(words) + 1)) AS place,
                 unnest([words[i:i + 13] FOR i IN range(1, len(words) + 1)]) AS ahead
          FROM texts WHERE NOT is_item), unnest(list_distinct(ahead)) AS seen(word)
    JOIN (SELECT terms, list_max([(len(term), term) FOR term IN terms])[2] AS longest
          FROM word_sets) ON word = longest
    WHERE list_has_all(ahead, terms) AND list_contains(terms, ahead[1])
), near AS (
    SELECT id, count(DISTINCT word) AS n_near
    FROM (SELECT id, unnest(range(place, place + len(stretch))) AS word
          FROM stretches WHERE NOT list_contains(stretch[2:], stretch[1]))
    GROUP BY id
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated, coalesce(n_near, 0) AS n_near
FROM texts LEFT JOIN found USING (id) LEFT JOIN near USING (id)
WHERE NOT is_item
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and configure the session for passing long texts to Python."""
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set excluded from training."""
    return (crc32(col(DOC_ID).cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the documents, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_documents(spark, data_dir), train_labels)


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store and read back their offsets, token counts and CRCs."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    docs = read_documents(spark, data_dir)
    store.write(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID)
    return store.read(packed=True).select(
        DOC_ID,
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items matched.

    ``n_near`` counts words in fuzzy matches, where a 10-gram may be reordered or span up to 14 words.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        DOC_ID,
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id among its near duplicates."""
    near_duplicates = find_near_duplicates(read_documents(spark, data_dir))
    return near_duplicates.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded bytes."""
    codec = ByteBpe(spark, read_ranks(get_tokenizer_path(BYTE_RANKS, tokenizer_dir)))
    return codec.round_trip(read_documents(spark, data_dir)).select(
        DOC_ID,
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, and the removed ranges."""
    return find_repeated_lines(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it with a threshold of 0.7."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return _with_predictions(scored, toxicity.THRESHOLD)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using a key from the Spark config or environment."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None) or os.environ.get(
        PSEUDONYM_SECRET_ENV_VAR
    )
    if not secret:
        raise ValueError(
            f"set {PSEUDONYM_SECRET_CONF} or {PSEUDONYM_SECRET_ENV_VAR} to a secret key"
        )
    return pseudonymize(read_documents(spark, data_dir), secret.encode())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and classify it with a threshold of 0.5."""
    docs = read_documents(spark, data_dir)
    statistics = write_scratch(quality.compute_document_statistics(docs))
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = quality.score_quality(
        statistics, quality.fit_quality(statistics, train_labels)
    )
    return _with_predictions(scored, 0.5)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and compute alignment weights."""
    tokenizer_paths = (
        get_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    report = Alignment(read_documents(spark, data_dir), *tokenizer_paths).report()
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return report.withColumn("groups_sha256", digest).drop("groups")


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    codec = SentencePiece(spark, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return codec.round_trip(read_documents(spark, data_dir)).select(
        DOC_ID,
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by benchmark similarity and sample 25% of those with at least 20 words."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return resample(
        compute_importance_weights(docs, benchmark), share=0.25, seed=7, min_words=20
    )


def _with_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(DOC_ID, is_held_out().alias("held_out"), "score", predicted)
