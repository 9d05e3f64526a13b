"""Connected components of a graph whose links may be as many as the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.expressions import spread_join
from parcelwise.session import ensure_checkpoint_dir


def _moved(links: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Put each node's parent in its place."""
    to = parents.select(F.col("node").alias(column), F.col("parent").alias("_p"))
    return spread_join(links, to, column).drop(column).withColumnRenamed("_p", column)


def _to_roots(parents: DataFrame) -> DataFrame:
    """Point every node to the root of its tree; each step doubles how far a node looks."""
    while True:
        onward = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_p"))
        steps = spread_join(parents, onward, "parent").select("node", F.col("_p").alias("parent"), (F.col("_p") != F.col("parent")).alias("moved"))
        steps = steps.checkpoint()
        parents = steps.select("node", "parent")
        if steps.filter("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node that has a link the smallest node it can reach: node, component.

    ``links`` has two bigint columns, a and b, in any order and number; loops and repeats do no
    harm, and an empty table gives an empty result.  Each round points nodes to their smallest
    neighbour, follows these pointers to their roots, and shrinks the graph to the roots, which are
    half of its nodes at most.  Rounds are cut by checkpoints, so a lost executor repeats one at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.least("a", "b"), F.greatest("a", "b")
    links = links.select(a.alias("a"), b.alias("b")).filter("a < b").distinct().checkpoint()
    rounds = []
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")), F.struct(F.col("b").alias("node"), F.col("a").alias("to")))).alias("l"))
        parents = both.groupBy("l.node").agg(F.least("node", F.min("l.to")).alias("parent"))
        parents = _to_roots(parents)
        rounds.append(parents)
        shrunk = _moved(_moved(links, "a", parents), "b", parents)
        links = shrunk.select(a.alias("a"), b.alias("b")).filter("a < b").distinct().checkpoint()
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[-1].withColumnRenamed("parent", "component")
    for parents in reversed(rounds[:-1]):
        onward = found.select(F.col("node").alias("parent"), F.col("component").alias("_c"))
        found = parents.join(onward, "parent", "left").select("node", F.coalesce("_c", "parent").alias("component"))
    return found
