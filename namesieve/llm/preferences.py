"""Format pairs of a chosen and a rejected conversation for preference training.

Only built-in functions are used. The turns are shuffled once, by pair, and all later steps are
windows and aggregates within that partitioning, which spill to disk. The only thing held in memory
is what a pair's own output row contains.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    count_if,
    least,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

PROMPT = "prompt"
CHOSEN = "chosen"
REJECTED = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written. Its text and `end` are trained on if its role is a trained one."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
) -> DataFrame:
    """One row per value of `key` in two frames of (`key`, ``turn``, ``role``, ``text``).

    ``prompt`` renders the ``n_prompt_turns`` leading turns that agree in role and text, and
    ``chosen`` and ``rejected`` the rest of each side, so prompt and completion together give the
    whole conversation. ``chosen_mask`` and ``rejected_mask`` list the parts of a completion to
    train on, as characters from 0 with the ``end`` excluded. They come from lengths, so markers
    inside a text cannot move them. ``status`` is 'identical' if the sides do not differ,
    'no_response' if one has nothing to train on, as when it is missing, and else 'ok'.

    Turns are in the order of their numbers, null last, and of role and text where those tie; the
    sides may number them differently. Repeated rows count once. A null role or text is empty, and
    a null key is a pair like any other. Texts are never cut, other columns are ignored, and no
    rows give no rows.
    """
    turns = _prepare_turns(chosen, key, CHOSEN).union(
        _prepare_turns(rejected, key, REJECTED)
    )
    turns = _assign_turn_parts(turns.repartition("pair").distinct())

    header = concat(lit(template.before_role), "role", lit(template.after_role))
    footer = lit(template.end + template.after_end)
    so_far = Window.partitionBy("pair", "part").orderBy("ordinal")
    turns = (
        turns.withColumn("written", concat(header, "text", footer))
        .withColumn(
            "end", F.sum(length("written")).over(so_far) - len(template.after_end)
        )
        .withColumn("start", col("end") - length("text") - len(template.end))
    )

    def in_order(condition: Column, *columns: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*columns))))

    part = col("part")
    is_trained = col("role").isin(*template.trained_roles)
    pairs = turns.groupBy("pair").agg(
        count_if(part == PROMPT).alias("n_prompt_turns"),
        *[
            array_join(
                in_order(part == name, "ordinal", "written")["written"], ""
            ).alias(name)
            for name in (PROMPT, CHOSEN, REJECTED)
        ],
        *[
            in_order((part == name) & is_trained, "start", "end").alias(f"{name}_mask")
            for name in (CHOSEN, REJECTED)
        ],
    )
    status = (
        when((col(CHOSEN) == "") & (col(REJECTED) == ""), "identical")
        .when(least(size("chosen_mask"), size("rejected_mask")) == 0, "no_response")
        .otherwise("ok")
    )
    return pairs.withColumn("status", status).withColumnRenamed("pair", key)


def _prepare_turns(conversations: DataFrame, key: str, side: str) -> DataFrame:
    turns = conversations.select(col(key).alias("pair"), "turn", "role", "text")
    return turns.fillna("", ["role", "text"]).withColumn("side", lit(side))


def _assign_turn_parts(turns: DataFrame) -> DataFrame:
    """Give each turn its ``part``, keeping the turns of the common prefix only once."""
    in_side = Window.partitionBy("pair", "side").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    is_alone = (
        count("*").over(Window.partitionBy("pair", "ordinal", "role", "text")) == 1
    )
    fork = F.min(when(col("is_alone"), col("ordinal"))).over(Window.partitionBy("pair"))
    return (
        turns.withColumn("ordinal", row_number().over(in_side))
        .withColumn("is_alone", is_alone)
        .withColumn("part", when(col("ordinal") >= fork, col("side")).otherwise(PROMPT))
        .filter((col("part") != PROMPT) | (col("side") == CHOSEN))
    )
