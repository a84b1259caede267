"""Infer missing terms and product IDs from links between store listings and catalog products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from namesieve.columns import KEY, NAME, NO_MATCH, TERM
from namesieve.operators.joins import lookup
from namesieve.operators.keys import normalize_to_keys
from namesieve.sources.tables import PRODUCT, Tables


def infer_terms_from_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a term for unmatched keys from the catalog products that their listings link to.

    Each listing votes for the longest term in its product's current name, with ties broken by
    ascending term. ``n_rows`` is the top term's vote count and ``agreement`` is its vote share.
    """
    tables = Tables(spark, data_dir)
    dictionary = tables.dictionary()
    products = dictionary.with_longest(tables.current_products()).filter(
        col(TERM) != NO_MATCH
    )
    links = normalize_to_keys(
        tables.listings("product_id").dropna().groupBy(NAME, "product_id").count()
    )
    votes = (
        lookup(
            dictionary.unmatched(links),
            products.select("product_id", TERM),
            "product_id",
        )
        .groupBy(KEY, TERM)
        .agg(F.sum("count").alias("votes"))
    )
    return votes.groupBy(KEY).agg(
        F.min(struct(-col("votes"), TERM))[TERM].alias(TERM),
        F.max("votes").alias("n_rows"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )


def link_listings_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a product for each unlinked listing if exactly one product has ever had its key."""
    tables = Tables(spark, data_dir)
    product_lookup = (
        normalize_to_keys(tables.read(PRODUCT).select("product_id", NAME))
        .groupBy(KEY)
        .agg(
            F.min("product_id").alias("product_id"),
            F.max("product_id").alias("last_id"),
        )
        .filter(col("product_id") == col("last_id"))
        .drop("last_id")
    )
    listings = tables.listings("listing_id", "product_id")
    unlinked = listings.filter(isnull("product_id") & isnotnull("listing_id"))
    linked = lookup(
        normalize_to_keys(unlinked.select("listing_id", NAME)),
        product_lookup,
        KEY,
        rescan=True,
    )
    return linked.select("listing_id", KEY, "product_id").distinct()
