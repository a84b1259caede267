"""Train a classifier that predicts a product's strain type from its description."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, length, lit

from namesieve.columns import KEY, NAME, TERM
from namesieve.functions.text import to_key, words
from namesieve.learning.models import before, likeliest_class, with_margins
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import lookup
from namesieve.operators.keys import distinct_keys
from namesieve.operators.ranking import first_per_group
from namesieve.sources.tables import PRODUCT, Tables
from namesieve.workspace import materialize_with_totals

log = logging.getLogger(__name__)

# Products updated on or after this date are held out for evaluation.
HOLDOUT_START_DATE = "2025-10-01"

_N_HASH_FEATURES = 1 << 18

# L2 regularization strength. It prevents overfitting to rare words, which are mostly names of
# other strains, and has little effect on frequent words.
_PENALTY = 30
_ITERATIONS = 30


def with_known_type(products: DataFrame, master_list: DataFrame) -> DataFrame:
    """Add ``known_type`` from the longest matching term that has a type, breaking ties alphabetically."""
    typed_entries = master_list.dropna(subset="strain_type")
    term_types = typed_entries.groupBy(TERM).agg(
        F.min("strain_type").alias("known_type")
    )
    candidates = lookup(
        Dictionary(typed_entries).matches(distinct_keys(products)), term_types, TERM
    )
    known_types = first_per_group(
        candidates, KEY, [length(TERM).desc(), "known_type"]
    ).drop(TERM)
    return lookup(
        products.withColumn(KEY, to_key(NAME)), known_types, KEY, "left", rescan=True
    )


def with_predicted_type(products: DataFrame) -> DataFrame:
    """Add ``predicted_type`` using a bag-of-words logistic regression fit on rows flagged ``trains``."""
    tokenized = products.withColumn("words", words("description"))
    tokenized, totals = materialize_with_totals(
        tokenized.drop("description"), n_training=count_if("trains")
    )
    if not totals["n_training"]:
        return tokenized.withColumn("predicted_type", lit(None).cast("string"))
    stages = [
        StringIndexer(
            inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_N_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            regParam=_PENALTY / totals["n_training"],
            standardization=False,
            maxIter=_ITERATIONS,
        ),
    ]
    indexer, hasher, classifier = (
        Pipeline(stages=stages).fit(tokenized.filter("trains")).stages
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    scored = with_margins(classifier, hasher.transform(tokenized))
    return label_converter.transform(scored.withColumn("prediction", likeliest_class()))


def learned_strain_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of every product with a description, matched or not, and log holdout accuracy."""
    tables = Tables(spark, data_dir)
    products = tables.read(PRODUCT).select(
        "product_id", "updated_at", NAME, "description"
    )
    products = with_known_type(
        products.dropna(subset="description"), tables.master_list()
    )
    has_known_type = isnotnull("known_type")
    is_training = has_known_type & coalesce(
        before("updated_at", HOLDOUT_START_DATE), lit(False)
    )
    predicted = with_predicted_type(products.withColumn("trains", is_training))

    is_held_out = has_known_type & ~is_training
    result, totals = materialize_with_totals(
        predicted.select("product_id", "updated_at", "known_type", "predicted_type"),
        held_out=count_if(is_held_out),
        right=count_if(is_held_out & (col("known_type") == col("predicted_type"))),
    )
    accuracy = totals["right"] / totals["held_out"] if totals["held_out"] else None
    log.info("held-out accuracy: %s", accuracy)
    return result
