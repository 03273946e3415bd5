"""Connected components: of a graph given by its edges, and of nodes that share bands of a sketch.

A band may hold very many nodes, so all pairs within it are never formed. First every node is compared
with one or two of the smallest nodes of its bands. Linked nodes carry one label. Nodes outside their band's
largest group are compared with single members of it, other ones each time, as long as that links a good part of
them. At last all nodes of a band with different labels are compared. So no link between groups is lost, and a large
group of copies needs few comparisons for each member.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.tables import checkpoint_root

#: Single members are tried again only if one in this many comparisons found a link: each turn reads all bands anew.
FRUITFUL = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has two columns of 64-bit node ids in any order; null ids and loops are passed over. Returns
    node and component for every node with an edge. In each round all nodes hand the smallest
    neighbour to their other neighbours, so long chains shrink fast, and a node with very many edges
    costs one joined row for each. Every round is written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        # What is exchanged by u serves all steps up to the next exchange.
        both = links.union(links.select("v", "u")).toDF("u", "v").repartition("u")
        least = both.groupBy(F.col("u").alias("n")).agg(F.min(F.least("u", "v")).alias("m"))
        larger = both.where("v > u").join(least, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u > v").repartition("u").distinct()
        least = larger.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        smaller = larger.join(least, F.col("u") == F.col("n"))
        smaller = smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("n", "m"))
        links = smaller.where("u > v").repartition("u").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", "node"))


def roots(parents: DataFrame) -> DataFrame:
    """The last ancestor of each node of a forest.

    ``parents`` has node and parent, one row for each node that has a smaller parent. Each round doubles the
    steps that a row has gone, so few rounds suffice.
    """
    found = parents.checkpoint()
    while True:
        above = found.toDF("of", "next")
        further = found.join(above, F.col("parent") == F.col("of"), "left")
        moved = further.select("node", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")).checkpoint()
        found = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return found


def label_by_bands(members: DataFrame, prepare: Callable[[DataFrame], Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """The groups of nodes that share bands and are confirmed as links.

    ``members`` has node and band. ``prepare`` gets the nodes (node) that share a band with another and returns a
    function, which gets distinct pairs (a, b) of them with a < b and returns those that are links.
    Returns node and component for every node with a link.
    """
    checkpoint_root(members.sparkSession)
    band = Window.partitionBy("band")
    members = members.select("band", "node", F.min("node").over(band).alias("first"), F.max("node").over(band).alias("last"))
    members = members.where("first < last").drop("last").checkpoint()
    confirm = prepare(members.select("node").distinct())
    few = members.where("node > first").groupBy(F.col("node").alias("b")).agg(F.explode(F.array_distinct(F.array(F.min("first"), F.mode("first")))).alias("a"))
    compared = few.select("a", "b").checkpoint()
    links = confirm(compared).checkpoint()
    turn, searching = 0, True
    while True:
        groups = connected_components(links).toDF("linked", "component").checkpoint()
        labelled = members.join(groups, F.col("node") == F.col("linked"), "left").select("band", "node", F.coalesce("component", "node").alias("label"))
        sizes = labelled.groupBy("band", "label").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("any"))
        largest = F.max_by(F.struct("label", "any", "n"), F.struct("n", "label")).alias("x")
        bands = sizes.groupBy("band").agg(largest, F.count("*").alias("labels"), F.sum("n").alias("total")).where("labels > 1")
        bands = bands.select("band", F.col("x.label").alias("usual"), F.col("x.any").alias("one"), (F.col("total") - F.col("x.n")).alias("others"), "total").checkpoint()
        work, total = bands.agg(F.sum(F.col("others") * F.col("total")), F.sum("total")).first()
        if not work:
            return groups.toDF("node", "component")
        mixed = labelled.join(bands.select("band", "usual", "one"), "band")
        others = mixed.where("label != usual")
        searching = searching and work > 4 * total
        if searching:
            across = others.select(F.least("node", "one").alias("a"), F.greatest("node", "one").alias("b"))
        else:
            others = others.select(F.col("band").alias("o_band"), F.col("node").alias("o_node"), F.col("label").alias("o_label"))
            across = mixed.join(others, F.col("band") == F.col("o_band")).where("label != o_label")
            across = across.select(F.least("node", "o_node").alias("a"), F.greatest("node", "o_node").alias("b"))
        across = across.distinct().join(compared, ["a", "b"], "left_anti").checkpoint()
        more = confirm(across).checkpoint()
        found = more.count()
        if not searching:
            return connected_components(groups.union(more)) if found else groups.toDF("node", "component")
        searching = found * FRUITFUL > across.count()
        # A group is as well linked by its smallest node alone.
        links, compared, turn = groups.union(more), compared.union(across), turn + 1
