"""Size thresholds for choosing in-memory or shuffle-based plans, read from the session config."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

AUTOMATON_BYTES = "spark.namesieve.automatonBytes"
BROADCAST_BYTES = "spark.namesieve.broadcastBytes"
ROWS_PER_FILE = "spark.namesieve.rowsPerFile"

_MIB = 1 << 20

# By default, Spark builds Bloom filters only from tables of up to 10 MB. These sizes are the
# maximum it allows.
_RUNTIME_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(2**63 - 1),
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(64 * _MIB),
}


def automaton_limit(spark: SparkSession) -> int:
    """Return the maximum size of term text, in bytes, for in-memory matching.

    Each Python worker holds that text, up to 36 bytes per term, and an automaton of up to 13 MB.
    """
    return int(spark.conf.get(AUTOMATON_BYTES, str(16 * _MIB)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in measured bytes, or -1 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(128 * _MIB)))


def rows_per_file(spark: SparkSession) -> int:
    """Return the maximum rows per data file, which bounds the rewrite for a single-row update."""
    return int(spark.conf.get(ROWS_PER_FILE, "250000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def runtime_join_filters(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow runtime Bloom filters on joins of any size, keeping explicit settings."""
    unset_keys = [
        key for key in _RUNTIME_FILTER_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _RUNTIME_FILTER_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
