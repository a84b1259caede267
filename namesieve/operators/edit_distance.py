"""Exact edit distance joins (single-character insertions, deletions and substitutions).

Texts are compared only if they share a *signature*: a variant that both can be reduced to. Similar
texts always share one, and texts that share one are nearly always similar, so the cost scales with
the input and output sizes rather than the number of possible pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    pmod,
    reverse,
    sequence,
    shiftright,
    startswith,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from namesieve.columns import KEY, TERM
from namesieve.frames import prefix_columns
from namesieve.functions.hits import HITS
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import (
    Measured,
    min_row_bytes,
    lookup,
    materialize_with_size,
    salted_join,
    self_join,
    repartition_evenly,
)
from namesieve.settings import broadcast_limit
from namesieve.workspace import materialize_with_ids, write_scratch

# Shorter texts resemble too many others for a fuzzy match to be meaningful.
MIN_FUZZY_LENGTH = 8

# Terms that share a half are compared directly up to this count, and by signature above it.
_HOT_HALF_THRESHOLD = 16

# A Bloom filter this many times smaller than the index has about 25 bits per signature.
_INDEX_TO_FILTER_RATIO = 4


def find_edit_distance_pairs(
    texts: DataFrame, max_edits: int, most_variants: int = 10_000
) -> DataFrame:
    """Find all pairs (a, b, n_edits), a < b, within `max_edits` in one column of distinct texts.

    Texts long enough to have over `most_variants` deletion variants use segment signatures instead.
    These find the same pairs with fewer signatures but more false-positive candidates.
    """
    texts = materialize_with_ids(repartition_evenly(texts.toDF("text")), "id")
    length = F.length("text")
    length_cutoff = round(most_variants ** (1 / max_edits))
    # The length ranges overlap so that both texts of any matching pair fall in the same range.
    short_texts = texts.filter(length <= length_cutoff + max_edits)
    long_texts = texts.filter(length > length_cutoff)
    # Only a bounded number of texts share a deletion variant, but segments can be heavily skewed.
    joined = self_join(_deletion_signatures(short_texts, max_edits), "signature")
    if not long_texts.isEmpty():
        segments = _segment_signatures(long_texts, max_edits)
        a = prefix_columns(segments, "a", "signature")
        b = prefix_columns(segments, "b", "signature")
        joined = joined.unionByName(salted_join(a, b, ["signature"]))
    candidates = (
        joined.filter(col("a_id") < col("b_id"))
        .select("a_id", "b_id")
        .distinct()
        .join(prefix_columns(texts, "a"), "a_id")
        .join(prefix_columns(texts, "b"), "b_id")
    )
    pairs = candidates.select(
        least("a_text", "b_text").alias("a"),
        greatest("a_text", "b_text").alias("b"),
        levenshtein("a_text", "b_text", max_edits).alias("n_edits"),
    )
    return pairs.filter(col("n_edits") > 0)


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of each text with up to `max_edits` characters deleted."""
    variants = texts.withColumn("last_cut", lit(1))
    text, position = col("text"), col("cut")
    is_duplicate_variant = (position > col("last_cut")) & (
        substring(text, position, 1) == substring(text, position - 1, 1)
    )
    for _ in range(max_edits):
        # Delete from left to right; deleting just past the end is a no-op.
        variants = (
            variants.withColumn(
                "cut", explode(sequence("last_cut", F.length(text) + 1))
            )
            .filter(~is_duplicate_variant)
            .select(
                "id",
                _delete_at(text, position).alias("text"),
                position.alias("last_cut"),
            )
        )
    return variants.select("id", xxhash64(text).alias("signature"))


def _segment_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash the segments each text could share with a match of equal or shorter length.

    Of the shorter text's ``max_edits + 1`` segments, at least one is unedited and shifted by at
    most `max_edits` characters.
    """
    length = F.length("text")
    width = floor(col("shorter") / (max_edits + 1)).cast("int")
    start = col("segment") * width + col("shift")
    signature = xxhash64("shorter", "segment", substring("text", start + 1, width))
    return (
        texts.withColumn("shorter", explode(sequence(length - max_edits, length)))
        .withColumn("segment", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(sequence(lit(-max_edits), lit(max_edits))))
        .filter(start >= 0)
        .select("id", signature.alias("signature"))
    )


def find_one_edit_matches(keys: DataFrame, terms: DataFrame) -> DataFrame:
    """Find (key, term) pairs where the key does not contain the term but would after one edit.

    Keys and terms must be distinct and normalized, and terms at least four characters long. One
    edit leaves one half of a term intact, so the halves are matched exactly, and only the text
    adjacent to each hit is compared with the term's other half, its remainder (``rest``).

    Most hits are false positives, and longer lists produce more per key. They are pruned at the
    join on ``half``: halves with few remainders are verified directly, while signatures for hot
    halves go through a Bloom filter before being written or shuffled.
    """
    keys = materialize_with_ids(repartition_evenly(keys), "key_id")
    halves = materialize_with_size(_split_term_halves(terms))
    blocking_cols = ["half", "forward"]
    width = when(count("*") > _HOT_HALF_THRESHOLD, F.min(F.length("rest"))).alias(
        "width"
    )
    hot_halves = halves.narrowed(
        halves.frame.groupBy(blocking_cols).agg(width).dropna()
    )
    tagged = lookup(halves.frame, hot_halves, blocking_cols, "left", rescan=True)
    is_hot = isnotnull("width")
    is_forward = col("forward")
    remainder = col("rest")
    blocks = materialize_with_size(
        tagged.drop(TERM).withColumn("rest", when(~is_hot, remainder)).distinct()
    )
    index = materialize_with_size(
        tagged.select(
            explode(_prefix_deletion_signatures(remainder)).alias("signature"),
            remainder,
            TERM,
        )
    )

    hits = (
        Dictionary(halves.frame.select(col("half").alias(TERM)))
        .with_hits(keys)
        .select("key_id", col(KEY).cast("binary"), inline(HITS).alias("start", "half"))
        .select("key_id", "half", *_hit_context())
    )
    term = when(is_forward, concat("half", remainder)).otherwise(
        concat(reverse(remainder), "half")
    )
    candidates = (
        lookup(hits, blocks, "half")
        .withColumn("beside", when(is_forward, col("after")).otherwise(col("before")))
        .filter(F.length("beside") >= coalesce("width", F.length(remainder)) - 1)
        .filter(is_hot | _starts_with_typo("beside", "rest"))
        .withColumn(
            "signature", explode_outer(_prefix_deletion_signatures(col("beside")))
        )
        .select("key_id", "beside", "signature", term.alias(TERM))
    )
    candidates = write_scratch(_bloom_filter_by_signature(candidates, index))
    direct_matches = candidates.dropna(subset=TERM)
    probes = candidates.drop(TERM).dropna(subset="signature")
    index_matches = lookup(probes, index, "signature", rescan=True).filter(
        _starts_with_typo("beside", "rest")
    )
    pairs = (
        direct_matches.select("key_id", TERM)
        .union(index_matches.select("key_id", TERM))
        .distinct()
    )
    return (
        pairs.join(keys, "key_id")
        .filter(~col(KEY).contains(col(TERM)))
        .select(KEY, TERM)
    )


def _split_term_halves(terms: DataFrame) -> DataFrame:
    """Return two rows per term: each half with its remainder, read outward from that half."""
    midpoint = floor(F.length(TERM) / 2).cast("int")
    prefix = left(TERM, midpoint)
    suffix = substr(TERM, midpoint + 1)

    def build_struct(half: Column, is_forward: bool, remainder: Column) -> Column:
        return struct(
            half.alias("half"),
            lit(is_forward).alias("forward"),
            remainder.alias("rest"),
        )

    halves = array(
        build_struct(prefix, True, suffix), build_struct(suffix, False, reverse(prefix))
    )
    return terms.select(TERM, inline(halves))


def _hit_context() -> tuple[Column, Column]:
    """Extract enough of the key ``before`` and ``after`` a hit to fit a remainder plus an insertion.

    Both read outward from the hit, so ``before`` is reversed.
    """
    start = col("start")
    context_length = F.length("half") + 2
    before = substring(
        KEY, greatest(start - context_length, lit(0)) + 1, least(start, context_length)
    )
    after = substring(KEY, start + F.length("half") + 1, context_length)
    return reverse(before.cast("string")).alias("before"), after.cast("string").alias(
        "after"
    )


def _prefix_deletion_signatures(text: Column) -> Column:
    """Hash each deletion variant of the first ``width`` characters; null if ``width`` is null."""
    variants = transform(
        sequence(lit(1), "width"),
        lambda position: xxhash64(
            "half", "forward", _delete_at(left(text, "width"), position)
        ),
    )
    return array_distinct(variants)


def _bloom_filter_by_signature(df: DataFrame, index: Measured) -> DataFrame:
    """Drop most rows with a signature missing from the index, and no others, without shuffling `df`.

    Each signature sets three bits in one 64-bit slot of a Bloom filter (Bloom, 1970) small enough
    to broadcast. Spark's runtime filter would require writing all the rows to files first.
    """
    filter_bytes = min(
        index.size // _INDEX_TO_FILTER_RATIO, broadcast_limit(df.sparkSession)
    )
    if filter_bytes < min_row_bytes(2):
        return df
    slot = pmod(shiftright("signature", 18), filter_bytes // min_row_bytes(2))
    one, mask = lit(1).cast("bigint"), lit(0)
    for shift in (0, 6, 12):
        bit = shiftright("signature", shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit))
    bloom_filter = index.frame.groupBy(slot.alias("slot")).agg(
        bit_or(mask).alias("bits")
    )
    joined = df.withColumn("slot", slot).join(broadcast(bloom_filter), "slot", "left")
    might_match = isnull("signature") | (col("bits").bitwiseAND(mask) == mask)
    return joined.filter(might_match).select(*df.columns)


def _starts_with_typo(text_col: str, prefix_col: str) -> Column:
    """Check that `text_col` starts with a one-edit variant of `prefix_col`, not an exact match."""
    length = F.length(prefix_col)
    midpoint = floor(length / 2).cast("int")
    head = left(prefix_col, midpoint)
    tail = substr(prefix_col, midpoint + 1)
    is_candidate = startswith(text_col, head) | contains(text_col, tail)
    is_deletion, is_substitution, is_insertion = (
        levenshtein(left(text_col, length + delta), prefix_col, 1) == 1
        for delta in (-1, 0, 1)
    )
    return (
        is_candidate
        & ~startswith(text_col, prefix_col)
        & (is_deletion | is_substitution | is_insertion)
    )


def _delete_at(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position, 1)
