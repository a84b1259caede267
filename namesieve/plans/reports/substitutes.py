"""Recommend substitute products of the same strain and category, regardless of name spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc,
    desc_nulls_last,
    posexplode,
    sort_array,
    struct,
)

from namesieve.columns import KEY, NAME, NO_MATCH, TERM
from namesieve.functions.text import has_key, to_key
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import lookup
from namesieve.operators.ranking import first_per_group, top_per_group
from namesieve.sources.stored import publish
from namesieve.sources.tables import PRODUCT, RETAIL, Tables
from namesieve.workspace import materialize

N_SUBSTITUTES = 5

_SUBSTITUTE_GROUP_COLUMNS = [TERM, "category"]


def assign_substitute_groups(catalogue: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Assign each product to a substitute group by the term and category of its latest version.

    Products missing either are dropped. Timestamp ties are broken by name, then category, ascending.
    """
    latest_first = [
        desc_nulls_last("updated_at"),
        *map(asc_nulls_last, (NAME, "category")),
    ]
    latest_products = first_per_group(
        catalogue.dropna(subset="product_id"), "product_id", latest_first
    )
    normalized_products = latest_products.filter(has_key("category")).select(
        "product_id", to_key(NAME).alias(KEY), to_key("category").alias("category")
    )
    matches = dictionary.with_longest(normalized_products)
    return matches.filter(col(TERM) != NO_MATCH).select(
        "product_id", *_SUBSTITUTE_GROUP_COLUMNS
    )


def rank_substitutes(
    products: DataFrame, listings: DataFrame, top_n: int = N_SUBSTITUTES
) -> DataFrame:
    """Return each product's `top_n` substitutes from its group, ranked by distinct store count.

    `products` is the output of `assign_substitute_groups`. Ties are broken by the lower product id.
    A product excludes only itself, so each group is first reduced to its top ``top_n + 1``
    candidates. This avoids a pairwise self-join, regardless of group size.
    """
    listings_by_product = listings.dropna(subset="product_id").groupBy("product_id")
    store_counts = listings_by_product.agg(count_distinct("store_id").alias("n_stores"))
    products = materialize(
        products.join(store_counts, "product_id", "left").fillna(0, "n_stores")
    )
    top_products = top_per_group(
        products, _SUBSTITUTE_GROUP_COLUMNS, [desc("n_stores"), "product_id"], top_n + 1
    )
    candidate = struct("place", "product_id", "n_stores")
    group_candidates = top_products.groupBy(*_SUBSTITUTE_GROUP_COLUMNS).agg(
        sort_array(collect_list(candidate)).alias("leaders")
    )
    substitutes = F.filter(
        "leaders", lambda other: other["product_id"] != col("product_id")
    )
    return (
        lookup(products, group_candidates, _SUBSTITUTE_GROUP_COLUMNS, rescan=True)
        .select(
            "product_id",
            TERM,
            posexplode(F.slice(substitutes, 1, top_n)).alias("before", "other"),
        )
        .select(
            "product_id",
            (col("before") + 1).alias("place"),
            col("other.product_id").alias("substitute_id"),
            TERM,
            "other.n_stores",
        )
    )


def product_substitutes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each product's five most widely stocked substitutes by strain and category."""
    tables = Tables(spark, data_dir)
    products = assign_substitute_groups(tables.read(PRODUCT), tables.dictionary())
    return publish(
        rank_substitutes(products, tables.read(RETAIL)), "product-substitutes", output
    )
