"""Tag source listings and products with the terms matched in their names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    nullif,
    sort_array,
    when,
)

from namesieve.columns import KEY, NAME, NO_MATCH, RAW_NAME, SOURCE, TERM
from namesieve.functions.hits import TERMS
from namesieve.functions.text import to_key
from namesieve.operators.joins import lookup, materialize_with_size, sample_rows
from namesieve.operators.keys import normalize_to_keys
from namesieve.sources.stored import publish
from namesieve.sources.tables import PRODUCT, Tables


def attach_mapping(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join `rows` to the mapping on the normalised name, producing one row per stored term.

    Rows without terms are kept, with a null term and the reason in ``match_state``: 'no_key',
    'pending' (not stored), 'unmatched' (stored with the no-match marker) or 'erased' (stored with
    null).
    """
    matched = mapping.filter(col(TERM) != NO_MATCH).distinct()
    max_term_length = F.max(length(TERM))
    reason = when(max_term_length.isNull(), "erased").when(
        max_term_length == 0, "unmatched"
    )
    keys_without_terms = mapping.groupBy(KEY).agg(reason.alias("match_state")).dropna()
    match_states = matched.withColumn("match_state", lit("matched"))
    match_states = match_states.unionByName(
        keys_without_terms, allowMissingColumns=True
    )

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn(KEY, nullif(to_key(NAME), lit("")))

    tagged = lookup(
        with_join_key(rows),
        match_states,
        KEY,
        "left",
        sample=with_join_key(sample_rows(rows)),
    )
    match_state = coalesce(
        "match_state", when(isnull(KEY), "no_key").otherwise("pending")
    )
    return tagged.select(*rows.columns, TERM, match_state.alias("match_state"))


def tag_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every shop listing with its stored terms, or with the reason why it has none."""
    tables = Tables(spark, data_dir)
    listings = tables.listings("listing_id").select(SOURCE, "listing_id", NAME)
    return publish(
        attach_mapping(listings, tables.mapping()), "tagged-listings", output
    )


def tag_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest version of each product with the sorted list of terms in its name."""
    tables = Tables(spark, data_dir)
    products_with_terms = tables.dictionary().with_terms(tables.current_products())
    tagged = products_with_terms.select(
        "product_id", RAW_NAME, sort_array(TERMS).alias("master_strains")
    )
    return publish(tagged, "tagged-products", output)


def listing_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mislinked listings, where the listing and product have terms but share none."""
    tables = Tables(spark, data_dir)
    dictionary = tables.dictionary()
    products = normalize_to_keys(
        tables.read(PRODUCT).select("product_id", NAME).dropna().distinct()
    )
    product_terms = dictionary.matches(products).select("product_id", TERM).distinct()
    product_terms = materialize_with_size(product_terms.withColumn("shared", lit(True)))

    listings = normalize_to_keys(
        tables.listings("product_id", "store_id").dropna(subset="product_id")
    )
    links = listings.groupBy("product_id", KEY).agg(
        count("*").alias("n_rows"), count_distinct("store_id").alias("n_stores")
    )
    disjoint_links = (
        lookup(dictionary.matches(links), product_terms, ["product_id", TERM], "left")
        .groupBy(*links.columns)
        .agg(count("shared").alias("n_shared"))
        .filter(col("n_shared") == 0)
    )
    matched_product_ids = product_terms.narrowed(
        product_terms.frame.select("product_id").distinct()
    )
    return lookup(disjoint_links, matched_product_ids, "product_id").drop("n_shared")
