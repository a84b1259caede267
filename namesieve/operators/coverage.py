"""Greedy maximum coverage."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrays_overlap,
    count,
    desc,
    explode,
    get,
    lit,
    sort_array,
)

from namesieve.frames import create_small_df
from namesieve.workspace import materialize_with_totals


def greedy_set_cover(items: DataFrame, options_col: str, max_picks: int) -> DataFrame:
    """Repeatedly pick the option that covers the most uncovered items; ties go to the smallest.

    `options_col` is an array column of the distinct strings that would cover the row's item.
    Returns one row per pick: (1-based pick, option, n_covered, n_left). Stops early when no option
    covers any remaining item.
    """
    groups = items.groupBy(sort_array(options_col).alias("options")).agg(
        count("*").alias("items")
    )
    groups, totals = materialize_with_totals(groups, n_items=F.sum("items"))
    n_uncovered, picks = totals["n_items"], []
    while len(picks) < max_picks and (
        batch := _next_greedy_picks(groups, max_picks - len(picks))
    ):
        for option, gain in batch:
            n_uncovered -= gain
            picks.append((len(picks) + 1, option, gain, n_uncovered))
        is_covered = arrays_overlap("options", lit([pick.option for pick in batch]))
        groups = groups.filter(~is_covered)
    schema = "pick int, option string, n_covered bigint, n_left bigint"
    return create_small_df(items.sparkSession, picks, schema)


def _next_greedy_picks(groups: DataFrame, max_picks: int) -> list[Row]:
    """Return the next (option, gain) picks that can be made without recomputing the gains.

    A pick can only lower the gains of other options, so the top options are taken in rank order,
    stopping before the first that shares an item with a higher-ranked one.
    """
    by_option = groups.select(explode("options").alias("option"), "items").groupBy(
        "option"
    )
    top_options = (
        by_option.agg(F.sum("items").alias("gain"))
        .orderBy(desc("gain"), "option")
        .take(max_picks)
    )
    if len(top_options) < 2:
        return top_options
    ranking = lit([row.option for row in top_options])
    second_best = get(array_intersect(ranking, "options"), 1)
    first_overlap = groups.agg(F.min(array_position(ranking, second_best))).first()[0]
    return top_options[: first_overlap - 1] if first_overlap else top_options
