"""Graph operators whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from namesieve.functions.kernels import collapse_links
from namesieve.operators.joins import (
    Measured,
    lookup,
    materialize_with_size,
    total_bytes,
)
from namesieve.workspace import (
    materialize_with_totals,
    write_scratch,
    write_scratch_with_totals,
)

RESOLVED = "resolved"
DANGLING = "dangling"
CYCLE = "cycle"


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest connected node, to each row of a single-column DataFrame.

    `input_edges` has two columns and is undirected. Large-star and small-star steps alternate until
    every component is a star around its smallest node (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Neighbours are aggregated to their minimum, never collected.
    Before each iteration, the edges within each partition are collapsed into stars locally.
    """
    (node_col,) = nodes.columns
    edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    while True:
        edges = write_scratch(edges.distinct().mapInArrow(collapse_links, edges.schema))
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        min_neighbours = endpoints.groupBy("node").agg(
            F.min("low").alias("least"),
            (F.min("low") != F.max("low")).alias("in_several_stars"),
        )
        min_neighbours, totals = materialize_with_totals(
            min_neighbours,
            size=total_bytes(min_neighbours),
            unsettled=count_if("in_several_stars"),
        )
        if not totals["unsettled"]:
            break
        edges = _run_star_steps(
            edges, Measured(min_neighbours.select("node", "least"), totals["size"])
        )
    labelled = nodes.join(
        edges.distinct().withColumnRenamed("high", node_col), node_col, "left"
    )
    return labelled.select(node_col, coalesce("low", node_col).alias("component"))


def _run_star_steps(edges: DataFrame, min_neighbours: Measured) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to its neighbourhood minimum."""
    min_by_low = Measured(
        min_neighbours.frame.toDF("low", "least"), min_neighbours.size
    )
    large_star = lookup(edges, min_by_low, "low", rescan=True)
    large_star = large_star.select("high", col("least").alias("low"))
    min_by_high = min_neighbours.narrowed(
        large_star.groupBy("high").agg(F.min("low").alias("least"))
    )
    return lookup(large_star, min_by_high, "high").select(
        explode(array("high", "low")).alias("high"), col("least").alias("low")
    )


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve (node, target) chains by pointer jumping, doubling the distance each iteration.

    Each node has one input row, with a null target if it is a root. The result has ``node``,
    ``target``, ``hops`` and ``outcome``: 'resolved' if the chain ends at the root ``target`` after
    ``hops`` pointers, 'dangling' if it references a missing node, or 'cycle' if it never ends.
    Roots are excluded from the iterations.
    """
    nodes = materialize_with_size(pointers)
    targets = nodes.frame.select("node", isnull("target")).toDF("target", "is_end")
    paths = lookup(
        nodes.frame.dropna(), nodes.narrowed(targets), "target", "left"
    ).select(
        "node",
        "target",
        lit(1).cast("bigint").alias("hops"),
        when(isnull("is_end"), DANGLING).when(col("is_end"), RESOLVED).alias("outcome"),
    )
    prev_n_pending = None
    while True:
        paths, totals = write_scratch_with_totals(
            paths, size=total_bytes(paths), open=count_if(isnull("outcome"))
        )
        # Each iteration completes at least one acyclic path, so no progress means only cycles remain.
        if totals["open"] in (0, prev_n_pending):
            break
        prev_n_pending = totals["open"]
        paths = _pointer_jump(Measured(paths, totals["size"]))
    roots = nodes.frame.filter(isnull("target")).withColumns(
        {"target": col("node"), "hops": lit(0), "outcome": lit(RESOLVED)}
    )
    return paths.fillna({"outcome": CYCLE}).unionByName(roots)


def _pointer_jump(paths: Measured) -> DataFrame:
    """Extend each pending path with the path that starts at its target."""
    is_pending = isnull("outcome")
    next_paths = Measured(
        paths.frame.toDF("via", "target", "more_hops", "outcome"), paths.size
    )
    pending = paths.frame.filter(is_pending).select(
        "node", col("target").alias("via"), "hops"
    )
    extended = lookup(pending, next_paths, "via", "left", rescan=True).select(
        "node", "target", (col("hops") + col("more_hops")).alias("hops"), "outcome"
    )
    return paths.frame.filter(~is_pending).unionByName(extended)
