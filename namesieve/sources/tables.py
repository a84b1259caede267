"""Readers for input tables stored as Parquet or in a Spark catalog."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, isnotnull, lit

from namesieve.columns import KEY, MAPPING_SCHEMA, NAME, RAW_NAME, SOURCE, TERM
from namesieve.frames import create_small_df
from namesieve.functions.text import to_key
from namesieve.operators.dictionary import Dictionary, EntryList, get_valid_terms
from namesieve.operators.keys import distinct_keys, union_source_rows
from namesieve.operators.ranking import first_per_group
from namesieve.sources.schemas import CATALOG_SCHEME, require_text_columns
from namesieve.sources.stored import ParquetTable
from namesieve.workspace import materialize

RETAIL = "retail"
RETAIL_HISTORICAL = "retail_historical"
PRODUCT = "product"
MASTER_LIST = "master_strain_list"
MASTER_EDITS = "master_strain_edits"
MAPPING = "strain_matches"
REVIEWS = "match_reviews"
NAME_LABELS = "name_labels"

LISTING_TABLES = (RETAIL, RETAIL_HISTORICAL)
SOURCE_TABLES = (*LISTING_TABLES, PRODUCT)

_TABLE_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet path or ``catalog:database.table``, requiring a ``strain`` text column."""
    if location.startswith(CATALOG_SCHEME):
        df = spark.table(location.removeprefix(CATALOG_SCHEME))
    else:
        df = spark.read.parquet(location)
    return require_text_columns(df, location, NAME)


def read_sources(spark: SparkSession, locations: Iterable[str]) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by location."""
    return {location: read_table(spark, location) for location in locations}


def select_terms(master_list: DataFrame) -> DataFrame:
    """Select the raw master list terms, aliased to avoid colliding with the key column."""
    return master_list.select(col(NAME).alias(TERM))


def get_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Return accepted and rejected reviews, deduplicating repeated deliveries."""
    df = reviews.select("review_id", NAME, TERM, "accepted", "reviewed_at")
    return df.filter(isnotnull("accepted")).distinct()


class Tables:
    """Access to the tables in a directory of ``<table>.parquet`` paths or a ``catalog:database``.

    Tables are opened lazily, so only those a job uses need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir)
        self.in_catalog = self._data_dir.startswith(CATALOG_SCHEME)
        self._opened: dict[str, DataFrame] = {}

    def location(self, table: str) -> str:
        """Return a table's location in the format that `read_table` accepts."""
        if self.in_catalog:
            return f"{self._data_dir}.{table}"
        return f"{self._data_dir.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as stored, reusing the DataFrame on later calls."""
        if table not in self._opened:
            self._opened[table] = read_table(self.spark, self.location(table))
        return self._opened[table]

    def has(self, table: str) -> bool:
        """Return whether the table exists. Read errors other than "not found" propagate."""
        try:
            self.read(table)
        except AnalysisException as error:
            if error.getCondition() not in _TABLE_NOT_FOUND_ERRORS:
                raise
        return table in self._opened

    def sources(self) -> dict[str, DataFrame]:
        """Return the source tables, keyed by table name."""
        return {table: self.read(table) for table in SOURCE_TABLES}

    def source_locations(self) -> list[str]:
        """Return the locations of the source tables."""
        return [self.location(table) for table in SOURCE_TABLES]

    def source_list(self) -> DataFrame:
        """Return one row per source table, so reports can include empty sources."""
        return self.spark.tvf.explode(lit(list(SOURCE_TABLES))).toDF(SOURCE)

    def source_rows(self, *columns: str) -> DataFrame:
        """Union all source tables as (source, name, *columns)."""
        return union_source_rows(self.sources(), *columns)

    def listings(self, *columns: str) -> DataFrame:
        """Union current and historical store listings as (source, name, *columns)."""
        return union_source_rows(
            {table: self.read(table) for table in LISTING_TABLES}, *columns
        )

    def keys(self) -> DataFrame:
        """Return the distinct keys across all sources."""
        return distinct_keys(self.source_rows())

    def unmatched_keys(self) -> DataFrame:
        """Return the keys that contain no master list term."""
        return self.dictionary().unmatched(self.keys())

    def arrivals(self) -> DataFrame:
        """Return each source row's name with its load or update time as ``arrived_at``."""
        listings = self.listings("loaded_at").select(NAME, "loaded_at")
        products = self.read(PRODUCT).select(NAME, "updated_at")
        return listings.union(products).toDF(NAME, "arrived_at")

    def current_products(self) -> DataFrame:
        """Return each product's ID and latest raw name and key, breaking ties by ascending name."""
        versions = self.read(PRODUCT).dropna(subset="product_id")
        latest_first = [desc_nulls_last("updated_at"), asc_nulls_last(NAME)]
        latest = first_per_group(versions, "product_id", latest_first)
        return latest.select(
            "product_id", col(NAME).alias(RAW_NAME), to_key(NAME).alias(KEY)
        )

    def brand_dictionary(self) -> Dictionary:
        """Build a `Dictionary` for matching normalized product brands."""
        brands = self.read(PRODUCT).select("brand").distinct()
        return Dictionary(materialize(brands.select(to_key("brand").alias(TERM))))

    def master_list(self) -> DataFrame:
        """Return the raw master list with its term column renamed to ``master_strain``."""
        return self.read(MASTER_LIST).withColumnRenamed(NAME, TERM)

    def terms(self) -> DataFrame:
        """Return the distinct non-empty master list terms."""
        return get_valid_terms(self.master_list())

    def dictionary(self) -> Dictionary:
        """Build a `Dictionary` for matching master list terms."""
        return Dictionary(self.master_list())

    def entries(self) -> EntryList:
        """Return the raw master list entries, including duplicate and empty terms."""
        return EntryList(select_terms(self.read(MASTER_LIST)))

    def master_edits(self) -> DataFrame:
        """Return the master list edit log with its term column renamed to ``master_strain``."""
        return self.read(MASTER_EDITS).withColumnRenamed(NAME, TERM)

    def mapping(self) -> DataFrame:
        """Return the stored mapping, or an empty DataFrame if the table does not exist yet."""
        if self.has(MAPPING):
            return require_text_columns(self.read(MAPPING), MAPPING, TERM).select(
                KEY, TERM
            )
        if self.in_catalog:
            return create_small_df(self.spark, [], MAPPING_SCHEMA)
        # ParquetTable distinguishes a directory that never existed from one moved during a commit.
        return ParquetTable(self.spark, self.location(MAPPING), MAPPING_SCHEMA).read()

    def verdicts(self) -> DataFrame:
        """Return the deduplicated review decisions. See `get_decided_reviews`."""
        return get_decided_reviews(self.read(REVIEWS))
