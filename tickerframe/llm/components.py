"""Connected components of a graph of links, by joins and grouped minima only."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.session import materialized


def _hung(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours that are larger (or not larger) than it from the least of them all."""
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = links.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a <> b")


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs from one other at most, and nothing hangs from a node that hangs itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return ends.where("hangs > 1 or hangs = 1 and holds = 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node but those that are their own component.

    ``links`` holds pairs ``a`` and ``b``, in any order, repeated or not. Alternates two steps that
    pull nodes towards their least neighbour until all hang from their component's least node: about as many
    rounds as the logarithm of the largest component. Each round is written to the shared checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialized(links, "links")
    while not _settled(links):
        links = materialized(_hung(_hung(links, True), False).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def links_among(ids: np.ndarray, entries: list[np.ndarray], close: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every item that links connect to a lesser one, and the least item that they connect it to.

    Only items that share an entry are compared, and only while nothing connects them yet, so a
    group of copies costs a few comparisons per member. ``close(one, others)`` tells which link.
    """
    group = np.arange(len(ids))
    _, entry = np.unique(np.concatenate(entries), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in entries])])
    order = np.argsort(entry, kind="stable")
    begin = np.searchsorted(entry[order], np.arange(entry.max() + 2))
    listed = np.repeat(np.arange(len(ids)), [len(x) for x in entries])[order]
    several = np.diff(begin)[entry] > 1
    for one in range(len(ids)):
        mine = entry[starts[one] : starts[one + 1]][several[starts[one] : starts[one + 1]]]
        if not len(mine):
            continue
        near = np.unique(np.concatenate([listed[begin[e] : begin[e + 1]] for e in mine.tolist()]))
        near = near[(near > one) & (group[near] != group[one])]
        if len(near):
            for other in near[close(one, near)].tolist():
                if group[other] != group[one]:
                    group[group == group[other]] = group[one]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    below = ids != least[group]
    return ids[below], least[group][below]


def linked_items(
    items: DataFrame,
    closeness: Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]],
    block_bytes: int,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Components of items that share an entry and are close: ``node`` and ``component``, as above.

    ``items`` has ``item``, ``entries`` and ``content``; one item may have several equal rows. ``closeness`` makes the
    comparison for a list of contents. Items connected by shared entries are compared together, many
    small groups in one task; a group of more than ``block_bytes`` is cut into blocks and each pair of blocks is a task.
    ``groups`` are those components of items, if they are known already.
    """
    if groups is None:
        listed = items.select("item", F.explode("entries").alias("entry")).distinct()
        least = listed.groupBy("entry").agg(F.min("item").alias("b"), F.count("*").alias("n")).where("n > 1")
        groups = connected_components(listed.join(least, "entry").select(F.col("item").alias("a"), "b"))
    groups = groups.union(groups.select("component", "component").distinct())
    members = items.join(groups, F.col("item") == F.col("node")).groupBy("component", "item")
    members = materialized(members.agg(F.any_value("content").alias("content"), F.any_value("entries").alias("entries")), "candidates")

    def compare(table: pa.Table) -> pa.Table:
        entries = [np.array(x, np.int64) for x in table["entries"].to_pylist()]
        nodes, least = links_among(table["item"].to_numpy(), entries, closeness(table["content"].to_pylist()))
        return pa.table({"a": nodes, "b": least, "whole": np.full(len(nodes), table["blocks"][0].as_py() == 1)})

    total = members.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    share = F.pmod(F.xxhash64("component"), F.lit(16 * total // block_bytes + 1))
    blocks = members.groupBy("component").agg((F.sum(F.octet_length("content")) / block_bytes + 1).cast("int").alias("blocks"))
    blocks = blocks.withColumn("share", F.when(F.col("blocks") == 1, share).otherwise(F.col("component")))
    dealt = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    pairs = dealt.select("share", "blocks", *pair, "item", "content", "entries").groupBy("share", "blocks", "low", "high")
    links = materialized(pairs.applyInArrow(compare, "a long, b long, whole boolean"), "links")
    whole = links.where("whole").select(F.col("a").alias("node"), F.col("b").alias("component"))
    parts = links.where("not whole")
    return whole.union(connected_components(parts)) if parts.limit(1).count() else whole
