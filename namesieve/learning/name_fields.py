"""Train a tagger that parses raw names into brand, strain, form and size.

Training labels are derived from the source tables: brands from the catalogue, strains from the
master list and accepted verdicts, and forms from words concentrated in one category. The tagger
learns the context of these words, so it generalizes to unknown brands and strains. Manually
labelled names are used only for evaluation.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    ifnull,
    isnotnull,
    lead,
    lit,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from namesieve.columns import KEY, NAME, RAW_NAME, TERM
from namesieve.frames import prefix_columns
from namesieve.functions.hits import (
    EDGES,
    HITS,
    covers_offset,
    filter_whole_word_hits,
    word_start_offset,
)
from namesieve.functions.text import CROSS_WORD, strip, to_key, words_with_gaps
from namesieve.learning.models import Classifier
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import (
    Measured,
    lookup,
    materialize_with_size,
    repartition_evenly,
)
from namesieve.operators.word_runs import with_word_boundaries
from namesieve.sources.tables import NAME_LABELS, Tables
from namesieve.workspace import (
    materialize,
    materialize_with_ids,
    materialize_with_totals,
)

log = logging.getLogger(__name__)

# In priority order, for words with more than one label (e.g. a brand named after a strain).
FIELDS = ("brand", "strain_text", "form", "size", "other")
BRAND, STRAIN, FORM, SIZE, OTHER = range(len(FIELDS))

_UNITS = "g|mg|ml|oz|pk"

# A word is common, and enters the tagger's vocabulary, if it co-occurs with this many distinct
# strains in names with a known brand. Otherwise a higher threshold applies, to exclude unknown brands.
# These are absolute counts rather than ratios, so a form such as 'Gummies' stays common regardless of
# how many other forms exist. In a small catalogue fewer words qualify, and more are tagged by context alone.
_COMMON_STRAINS = 5
_COMMON_STRAINS_WITHOUT_BRAND = 25

# A common word is a filler if it is rarely part of a brand or strain, often co-occurs with a known
# strain, and does so across many distinct strains.
_FILLER_KNOWN_SHARE = 0.05
_FILLER_ACCOMPANIED_SHARE = 0.4
_FILLER_STRAINS_PER_USE = 0.2

# A filler is a form if at least this fraction of its occurrences falls in one category.
_FORM_PURITY = 0.7

# Hold out one in every N names to evaluate the tagger.
_HOLD_OUT_EVERY = 10


def split_names(names: DataFrame, brands: Dictionary, strains: Dictionary) -> DataFrame:
    """Parse (raw_name, category) rows with distinct names into one column per field, null if absent."""
    names = materialize_with_ids(repartition_evenly(names), "name_id")
    labelled = _with_labels(materialize(_explode_words(names, brands, strains)))
    features = _features()
    featurized = materialize(labelled.withColumns(features))

    is_training = isnotnull("label") & ~col("held_out")
    examples = featurized.filter(is_training).withColumn("weight", lit(1))
    tagger = Classifier.fit(examples, ["symbol", "gap", *features], len(FIELDS))
    predicted, totals = materialize_with_totals(
        tagger.with_class(featurized.filter(~is_training), "predicted").drop(
            "symbol", "gap", *features
        ),
        held_out=count("label"),
        right=count_if(col("label") == col("predicted")),
    )
    accuracy = totals["right"] / totals["held_out"] if totals["held_out"] else None
    log.info("held-out share of words tagged as the tables suggest: %s", accuracy)

    tagged = predicted.unionByName(examples, allowMissingColumns=True)
    field = coalesce("label", "predicted").alias("field")
    sorted_pieces = sort_array(collect_list(struct("place", "piece", field)))
    pieces_by_name = tagged.groupBy("name_id").agg(sorted_pieces.alias("pieces"))
    field_columns = [
        _extract_field_text(index).alias(FIELDS[index])
        for index in (BRAND, STRAIN, FORM, SIZE)
    ]
    return names.join(pieces_by_name, "name_id", "left").select(
        RAW_NAME, *field_columns
    )


def field_accuracy(
    fields: DataFrame | Measured, labels: DataFrame
) -> dict[str, float | None]:
    """Return the per-field accuracy of `split_names` against manual labels, compared by normalized key.

    Labels are deduplicated, and those whose name is missing from `fields` are ignored.
    """
    field_names = FIELDS[:OTHER]
    distinct_labels = labels.select(
        "label_id", col(NAME).alias(RAW_NAME), *field_names
    ).distinct()
    joined = lookup(prefix_columns(distinct_labels, "said", RAW_NAME), fields, RAW_NAME)

    def build_accuracy_expr(field: str) -> Column:
        actual, expected = (
            to_key(ifnull(column, lit(""))) for column in (field, f"said_{field}")
        )
        return avg((actual == expected).cast("int")).alias(field)

    return joined.agg(*map(build_accuracy_expr, field_names)).first().asDict()


def learned_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each name into brand, strain, form and size, then match on the strain text only.

    ``master_strain`` is the longest term in that text, or the no-match marker. Logs
    `field_accuracy` if a table of manually labelled names exists.
    """
    tables = Tables(spark, data_dir)
    rows = (
        tables.source_rows("category")
        .dropna(subset=NAME)
        .withColumnRenamed(NAME, RAW_NAME)
    )
    names = rows.groupBy(RAW_NAME).agg(to_key(F.max("category")).alias("category"))
    strains = (
        tables.terms()
        .union(tables.verdicts().filter("accepted").select(TERM))
        .distinct()
    )
    fields = split_names(
        names, tables.brand_dictionary(), Dictionary(materialize(strains))
    )
    if tables.has(NAME_LABELS):
        materialized = materialize_with_size(fields)
        fields = materialized.frame
        accuracy = field_accuracy(materialized, tables.read(NAME_LABELS))
        for field, score in accuracy.items():
            log.info("share of labels that agree: %s for %s", score, field)
    return (
        tables.dictionary()
        .with_longest(fields.withColumn(KEY, to_key("strain_text")))
        .drop(KEY)
    )


def _name_window() -> Window:
    return Window.partitionBy("name_id").orderBy("place")


def _explode_words(
    names: DataFrame, brands: Dictionary, strains: Dictionary
) -> DataFrame:
    """Return one row per word, with its dictionary-matched field (``known``) and its name's strain id."""
    names = with_word_boundaries(names, RAW_NAME)
    for alias, dictionary in {"brands": brands, "strains": strains}.items():
        names = (
            dictionary.with_hits(names)
            .withColumn(alias, filter_whole_word_hits(HITS, EDGES))
            .drop(HITS)
        )
    name_columns = {
        "held_out": pmod(crc32(RAW_NAME), _HOLD_OUT_EVERY) == 0,
        "has_brand": size("brands") > 0,
        "strain_id": array_min(transform("strains", lambda hit: xxhash64(hit.term))),
    }
    start = col("start")
    known_field = when(covers_offset("brands", start), BRAND).when(
        covers_offset("strains", start), STRAIN
    )
    word_columns = {
        "word": regexp_replace(to_key("piece"), "[0-9]", "0"),
        "gap": regexp_replace("piece", r"[\p{L}\p{N}\p{Z}\s]+", ""),
        "known": known_field,
    }
    return (
        names.withColumns(name_columns)
        .select("*", posexplode(words_with_gaps(RAW_NAME)).alias("place", "piece"))
        .withColumn("start", word_start_offset(EDGES, col("place")))
        .withColumns(word_columns)
        .select("name_id", "category", "place", "piece", *name_columns, *word_columns)
    )


def _find_common_words(words: DataFrame) -> DataFrame:
    """Return the common words, with ``filler`` set to the field of each filler word."""
    by_category = words.dropna(subset="category").groupBy("word", "category").count()
    purity = by_category.groupBy("word").agg(
        (F.max("count") / F.sum("count")).alias("purity")
    )
    by_strain = words.groupBy("word", "strain_id").agg(
        count("*").alias("uses"),
        count("known").alias("known_uses"),
        bool_or("has_brand").alias("has_brand"),
    )
    n_uses = F.sum("uses")
    n_strains = count("strain_id")
    has_strain = isnotnull("strain_id")
    is_common = (count_if(has_strain & col("has_brand")) >= _COMMON_STRAINS) | (
        n_strains >= _COMMON_STRAINS_WITHOUT_BRAND
    )
    is_filler = (
        (F.sum("known_uses") < n_uses * _FILLER_KNOWN_SHARE)
        & (F.sum(when(has_strain, col("uses"))) >= n_uses * _FILLER_ACCOMPANIED_SHARE)
        & (n_strains >= n_uses * _FILLER_STRAINS_PER_USE)
    )
    word_flags = by_strain.groupBy("word").agg(
        is_common.alias("common"), is_filler.alias("is_filler")
    )
    common_words = word_flags.filter("common").join(purity, "word", "left")
    field = when(col("purity") >= _FORM_PURITY, FORM).otherwise(OTHER)
    filler_field = when(col("is_filler"), field)
    return common_words.select(
        "word", col("word").alias("symbol"), filler_field.alias("filler")
    )


def _with_labels(words: DataFrame) -> DataFrame:
    """Add each word's weak ``label``, where one can be derived, and its ``symbol`` feature."""

    def lead_word(offset: int) -> Column:
        word_text = concat("word", "gap", lit(" "))
        return lead(word_text, offset, "").over(_name_window()) if offset else word_text

    is_size_start = concat(lead_word(0), lead_word(1), lead_word(2)).rlike(
        rf"^(0+[./] )?(0+ ?)?({_UNITS})\b"
    )
    pattern_label = (
        when(is_size_start, SIZE)
        .when(col("word") == CROSS_WORD, STRAIN)
        .when(col("gap").startswith("%"), OTHER)
    )
    label = coalesce("known", pattern_label, "filler").cast("double")
    symbol = coalesce("symbol", lit("?"))
    words = lookup(words, _find_common_words(words), "word", "left", rescan=True)
    return words.select(
        "name_id",
        "place",
        "piece",
        "gap",
        "held_out",
        symbol.alias("symbol"),
        label.alias("label"),
    )


def _features() -> dict[str, Column]:
    offsets = {"before": -1, "after": 1, "two_before": -2, "two_after": 2}
    return {
        f"{column}_{suffix}": lead(column, offset, "none").over(_name_window())
        for column in ("symbol", "gap")
        for suffix, offset in offsets.items()
    }


def _extract_field_text(field: int) -> Column:
    text = array_join(F.filter("pieces", lambda word: word.field == field)["piece"], "")
    return nullif(strip(regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+$", "")), lit(""))
