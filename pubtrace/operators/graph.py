"""Connected components of a bipartite graph given as an edge table.

A key held by one node links nothing and drops out at once; every other key links its nodes to
the smallest of them. The links are then contracted: each round every node merges into the
first node of its neighbourhood, and links inside a merged group vanish. The order of nodes is
shuffled anew each round, so a chain halves whatever its ids are, and the tables shrink from
round to round. The rounds therefore grow with the logarithm of the longest chain, and all of
them together move little more than the first. Nodes with very many links are joined over
salted sub-keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.operators.skew import HOT_SHARE, salted_join
from pubtrace.session import checkpoint_dir, materialize


SALTS = 16
# A key or node with fewer rows is no load for a single task.
HOT_ROWS = 10_000


def connected_components(edges: DataFrame, node: str, key: str, alone: bool = True) -> DataFrame:
    """``(node, component)``: component is the smallest node id in the node's component.

    Without ``alone``, nodes that are linked to no other are left out. ``edges`` is read two or three
    times, so an expensive table should be stored first.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(F.col("n").isNotNull() & F.col("k").isNotNull())
    merges, links = [], materialize(_links(e), "links", columnar=False)
    while n_links := links.count():
        merge = materialize(_merge(links, len(merges)), "merges", columnar=False)
        hot = _hot(merge, "n", n_links)
        for end in ("a", "b"):
            to = merge.select(F.col("n").alias("_n"), F.col("into").alias("_into"))
            links = _join(links, to, end, "_n", "inner", hot).withColumn(end, F.col("_into")).drop("_n", "_into")
        links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                            "links", columnar=False)
        merges.append(merge)
    found = _followed(merges) if merges else e.select("n", F.col("n").alias("component")).limit(0)
    if alone:
        found = e.select("n").distinct().join(found, "n", "left").withColumn("component", F.coalesce("component", "n"))
    return found.select(F.col("n").alias(node), F.col("component"))


def _links(e: DataFrame) -> DataFrame:
    """``(a, b)``: every node ``b`` of a shared key with the key's smallest node ``a``."""
    shared = materialize(e.groupBy("k").agg(F.min("n").alias("a"), F.max("n").alias("last"), F.count(F.lit(1)).alias("n_links"))
                         .where("a < last").select(F.col("k").alias("_k"), "a", "n_links"), "keys", columnar=False)
    total = shared.agg(F.sum("n_links")).first()[0] or 0
    joined = _join(e, shared.drop("n_links"), "k", "_k", "inner", _hot(shared, "_k", total))
    return joined.where("a < n").select("a", F.col("n").alias("b")).distinct()


def _merge(links: DataFrame, round_number: int) -> DataFrame:
    """``(n, into, n_links)``: for each linked node the first node among itself and its neighbours."""
    def place(name: str):
        # Keys link their nodes to the smallest one, so the first round takes nodes as they are sorted.
        return F.struct((F.xxhash64(F.lit(round_number), name) if round_number else F.lit(0).cast("long")).alias("order"), F.col(name).alias("n"))

    both = links.select(F.inline(F.array(F.struct(F.col("a").alias("n"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("n"), F.col("a").alias("other")))))
    first = both.groupBy("n").agg(F.min(place("other")).alias("first"), F.count(F.lit(1)).alias("n_links"))
    return first.select("n", F.least("first", place("n"))["n"].alias("into"), "n_links")


def _followed(merges: list[DataFrame]) -> DataFrame:
    """``(n, component)``: where each node ends up after all merges, named by the smallest node that ends there."""
    end = merges[-1].select("n", F.col("into").alias("end"))
    for merge in reversed(merges[:-1]):
        end = merge.join(end.select(F.col("n").alias("into"), "end"), "into", "left").select("n", F.coalesce("end", "into").alias("end"))
    end = materialize(end, "ends", columnar=False)
    groups = materialize(end.groupBy("end").agg(F.min("n").alias("component"), F.count(F.lit(1)).alias("n_links"))
                         .withColumnRenamed("end", "_end"), "components", columnar=False)
    hot = _hot(groups, "_end", groups.agg(F.sum("n_links")).first()[0] or 0)
    return _join(end, groups.drop("n_links"), "end", "_end", "inner", hot).select("n", "component")


def _hot(counted: DataFrame, key: str, total: int) -> list:
    """The keys with a large share of ``total`` rows, at most ``2 / HOT_SHARE``."""
    if total < HOT_ROWS:
        return []
    return [r[0] for r in counted.where(F.col("n_links") >= max(HOT_ROWS, HOT_SHARE * total)).select(key).collect()]


def _join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str, hot: list) -> DataFrame:
    if hot:
        return salted_join(big, small, big_key, small_key, how, hot)
    return big.join(small, big[big_key] == small[small_key], how)
