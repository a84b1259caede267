"""A term suggestion model that is trained once, saved, and applied incrementally to new names.

Training generates candidates only for reviewed keys, and an update only for keys whose stored
suggestion is missing or stale. Neither candidate search grows with the number of other names.
"""

import json
import uuid
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, isnull, lit, xxhash64

from namesieve.columns import KEY, RAW_NAME, TERM
from namesieve.functions.text import has_key, to_key
from namesieve.learning.models import Classifier, count_votes
from namesieve.learning.term_suggestions import (
    MIN_CHANCE,
    MIN_COVERAGE,
    MIN_PROMISE,
    Ranker,
    fit_ranker,
    propose_terms,
    spellings_and_terms,
    suggestible_terms,
)
from namesieve.operators.dictionary import Dictionary
from namesieve.operators.joins import lookup, materialize_with_size
from namesieve.operators.keys import get_distinct_raw_names
from namesieve.sources.files import Folder
from namesieve.sources.stored import open_table
from namesieve.sources.tables import get_decided_reviews
from namesieve.sources.upserts import KeyedTable
from namesieve.workspace import write_scratch, write_scratch_with_totals

# Written last as a commit marker: a model folder without it is incomplete.
_MANIFEST = "model.json"


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores a candidate pair needs to pass `propose_terms` and `contenders`."""

    min_chance: float = MIN_CHANCE
    min_coverage: float = MIN_COVERAGE
    min_promise: float = MIN_PROMISE


@dataclass(frozen=True)
class Suggester:
    """A fitted `ranker` with the term `popularity` and `thresholds` used to train it."""

    model_id: str
    thresholds: Thresholds
    popularity: DataFrame
    ranker: Ranker

    @classmethod
    def fit(
        cls,
        sold_names: DataFrame,
        reviews: DataFrame,
        entries: DataFrame,
        thresholds: Thresholds = Thresholds(),
    ) -> Self:
        """Train on all decided `reviews`, using `sold_names` to compute term popularity.

        Redelivered reviews are deduplicated. With no reviews, every confidence is 0.5.
        """
        votes = count_votes(get_decided_reviews(reviews))
        spellings, terms = spellings_and_terms(sold_names, reviews, entries, votes)
        reviewed = lookup(
            spellings, votes.select(KEY).distinct(), KEY, "left_semi", rescan=True
        )
        reviewed = write_scratch(reviewed)
        terms = write_scratch(terms)
        candidates = propose_terms(
            reviewed, terms, thresholds.min_chance, thresholds.min_coverage
        )
        ranker, _ = fit_ranker(candidates, votes, thresholds.min_promise)
        return cls(uuid.uuid4().hex, thresholds, terms, ranker)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`. Raise `FileNotFoundError` if it is missing or incomplete."""
        folder = Folder(spark, path)
        if not (folder / _MANIFEST).exists():
            raise FileNotFoundError(f"{folder} holds no complete model")
        manifest = json.loads((folder / _MANIFEST).read_text())
        ranker = Ranker(
            Classifier.load(str(folder / "screen")),
            spark.read.parquet((folder / "rules").pattern),
            Classifier.load(str(folder / "chooser")),
        )
        popularity = spark.read.parquet((folder / "popularity").pattern)
        return cls(
            manifest["model_id"],
            Thresholds(**manifest["thresholds"]),
            popularity,
            ranker,
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder. Raise `FileExistsError` if the folder already exists."""
        folder = Folder(self.popularity.sparkSession, path)
        if folder.exists():
            raise FileExistsError(
                f"{folder} exists; give each model a folder of its own"
            )
        self.popularity.write.parquet(str(folder / "popularity"))
        self.ranker.rules.write.parquet(str(folder / "rules"))
        self.ranker.screen.save(str(folder / "screen"))
        self.ranker.chooser.save(str(folder / "chooser"))
        manifest = {"model_id": self.model_id, "thresholds": asdict(self.thresholds)}
        (folder / f"_{_MANIFEST}").write_text(json.dumps(manifest))
        (folder / f"_{_MANIFEST}").rename(folder / _MANIFEST)

    def suggest(self, spellings: DataFrame, entries: DataFrame) -> DataFrame:
        """Return a suggested term and ``confidence`` for each key in `spellings`, or nulls if none.

        Only terms in the master list `entries` are suggested. Terms added after training are
        included, with the popularity of an unused term.
        """
        thresholds = self.thresholds
        terms = suggestible_terms(entries).join(self.popularity, TERM, "left")
        terms = terms.fillna(1, "popularity")
        candidates = propose_terms(
            spellings, terms, thresholds.min_chance, thresholds.min_coverage
        )
        evidence = self.ranker.evidence(candidates, thresholds.min_promise)
        return self.ranker.choose(spellings.select(KEY).distinct(), evidence)


def suggestion_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table with one row per unmatched key. ``basis`` hashes the model id and the key's spellings."""
    schema = f"{KEY} string, {TERM} string, confidence double, basis bigint"
    return KeyedTable(open_table(spark, location, schema), [KEY])


def update_suggestions(
    table: KeyedTable, sold_names: DataFrame, entries: DataFrame, suggester: Suggester
) -> int:
    """Sync a `suggestion_table` with the unmatched keys and return the number of keys recomputed.

    A key is recomputed if it is new, its spellings or the model changed, or its term was removed
    from the master list. Other keys therefore pick up new terms only with the next model. Keys that
    now match or are no longer sold are deleted. An interrupted update is safe to rerun.
    """
    names = (
        get_distinct_raw_names(sold_names)
        .filter(has_key(RAW_NAME))
        .withColumn(KEY, to_key(RAW_NAME))
    )
    spellings = write_scratch(Dictionary(entries).unmatched(names))
    fingerprint = xxhash64(lit(suggester.model_id), bit_xor(xxhash64(RAW_NAME)))
    unmatched_keys = materialize_with_size(
        spellings.groupBy(KEY).agg(fingerprint.alias("basis"))
    )
    stale = unmatched_keys.frame.join(
        _filter_valid_suggestions(table.read(), entries), [KEY, "basis"], "left_anti"
    )
    stale, totals = write_scratch_with_totals(stale, n_keys=count("*"))
    updates = table.read().limit(0)
    if totals["n_keys"]:
        stale_spellings = write_scratch(
            lookup(spellings, stale, KEY, "left_semi", rescan=True)
        )
        updates = suggester.suggest(stale_spellings, entries).join(stale, KEY)
    table.upsert(updates)
    table.retain(unmatched_keys)
    return totals["n_keys"]


def _filter_valid_suggestions(suggestions: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep rows whose suggested term is null or still in the master list."""
    listed_terms = suggestible_terms(entries).withColumn("listed", lit(True))
    joined = lookup(suggestions, listed_terms, TERM, "left", rescan=True)
    return joined.filter(isnull(TERM) | col("listed"))
