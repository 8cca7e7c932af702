"""A prefix trie of conversations: which openings they share, and what sharing would save.

The trie is a z-fast trie kept as tables. A prefix is known by a 128-bit key, the XOR of hashes of its turns and
their places, so a conversation's prefixes are compared without its texts. A compacted node spans the turns from
its parent's depth to its own and is stored under its handle: the prefix whose length, of all lengths in that span,
is divisible by the highest power of two.

Conversations are inserted in batches. Each one looks for its exit node by fat binary search: it asks for the handle
in the middle of the lengths still open, and a hit or a miss halves them. Of all conversations that leave the trie at
one point by one turn, a random one is inserted per batch, so the others' common openings are in place for the next
search and the expected number of batches grows with the logarithm of the number of conversations.

Long conversations are cut into pieces of ``PIECE`` turns, each in a trie of its own below the prefix before it, so no
row grows with a conversation's length. Equal conversations are merged before anything else. Searches are joins with a
table that holds each handle once, so a popular opening's searches can be split over tasks.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubtrace.operators.sequence import number_rows
from pubtrace.session import materialize

PIECE = 15  # a search in a piece takes at most four steps
BLOCK = 1024


ROOT = ""  # the key of the prefix without turns


def _running(df: DataFrame, group: str, place: str, values: dict[str, str]) -> DataFrame:
    """Turn each column of ``values`` into its running ``bit_xor`` or ``sum`` by ``place`` within ``group``.

    Blocks of ``BLOCK`` places are summed apart and their totals added, so a long group isn't one task's work.
    """
    def total(name: str) -> Column:
        return getattr(F, values[name])(name)

    block = F.floor((F.col(place) - 1) / BLOCK).alias("_block")
    rows = df.select("*", block)
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(F.col(group).alias("_group"), block.alias("_at")).agg(*[total(v).alias(v) for v in values])
    sums = sums.select("_group", "_at", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    here = Window.partitionBy(group, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(sums, (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_at")))
    both = {v: F.col(f"_before_{v}").bitwiseXOR(total(v).over(here)) if how == "bit_xor" else F.col(f"_before_{v}") + total(v).over(here)
            for v, how in values.items()}
    return joined.select(*[both[c].alias(c) if c in both else c for c in df.columns])


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, key, total)``: per turn the key of the prefix it ends, and the characters of all turns so far."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.length(text).cast("long").alias("total"))
    placed = number_rows(hashed, [F.col("turn").asc_nulls_first(), "a", "b"], ["conv_id"], name="depth").select(
        "conv_id", "depth", F.xxhash64("depth", "a").alias("a"), F.xxhash64("b", "depth").alias("b"), "total")
    return _running(placed, "conv_id", "depth", {"a": "bit_xor", "b": "bit_xor", "total": "sum"}).select(
        "conv_id", "depth", F.concat_ws(":", F.hex("a"), F.hex("b")).alias("key"), "total")


def _middle(low: Column, high: Column) -> Column:
    """The length in (low, high] that is divisible by the highest power of two."""
    power = F.call_function("shiftleft", F.lit(1), F.floor(F.log2(low.bitwiseXOR(high))).cast("int"))
    return high - high % power


def _shared(path: str, keys: str) -> Column:
    """How many of an edge's turns a path follows: prefix keys are equal up to the turn where they part."""
    return F.size(F.array_intersect(path, keys))


def _locate(paths: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Add to each path the edge where it leaves the trie (``top``, ``bottom``, ``edge``) and the length it shares.

    ``met`` is a node's depth that the path is known to reach, where the search begins.
    """
    handles = nodes.select(F.col("handle").alias("_handle"), F.col("top").alias("_top"), F.col("bottom").alias("_bottom"), F.col("keys").alias("_edge"))
    found = paths.withColumns({"low": F.col("met"), "high": F.size("path"), "top": F.col("met"), "bottom": F.col("met"),
                               "edge": F.lit(None).cast("array<string>")})
    for _ in range(steps):
        ask = F.when(F.col("low") < F.col("high"), _middle(F.col("low"), F.col("high")))
        asked = found.withColumn("_ask", ask).withColumn("_key", F.get("path", F.col("_ask") - 1))
        hit = F.col("_handle").isNotNull()
        found = asked.join(handles, F.col("_key") == F.col("_handle"), "left").select(
            *paths.columns, F.when(hit, F.col("_bottom")).otherwise(F.col("low")).alias("low"),
            F.when(hit | F.col("_ask").isNull(), F.col("high")).otherwise(F.col("_ask") - 1).alias("high"),
            *[F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("top", "bottom", "edge")])
    reached = F.when(F.col("edge").isNull(), F.col("met")).otherwise(F.col("top") + _shared("path", "edge"))
    found = found.withColumn("length", reached)
    # A path that follows the whole edge may go on into a child whose handle lies beyond the turn where they part.
    children = nodes.select(F.get("keys", F.lit(0)).alias("_first"), F.col("top").alias("_top"), F.col("bottom").alias("_bottom"), F.col("keys").alias("_edge"))
    asked = found.withColumn("_key", F.when(F.col("length") == F.col("bottom"), F.get("path", F.col("length"))))
    hit = F.col("_first").isNotNull()
    return asked.join(children, F.col("_key") == F.col("_first"), "left").select(
        *paths.columns, *[F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("top", "bottom", "edge")],
        F.when(hit, F.col("_top") + _shared("path", "_edge")).otherwise(F.col("length")).alias("length"))


def build_trie(prefixes: DataFrame) -> DataFrame:
    """The compacted nodes of a trie of distinct conversations, given by their ``turn_prefixes``.

    Returns ``(owner, above, top, bottom, keys, totals, parent, before, handle)``: an edge's prefixes are ``keys``, found in
    conversation ``owner`` after its first ``above + top`` turns, with ``totals`` characters up to each; ``parent`` and
    ``before`` are the key and total where it begins. Every conversation ends at a node.
    """
    piece = F.floor((F.col("depth") - 1) / PIECE)
    pieces = prefixes.groupBy("conv_id", piece.alias("piece")).agg(F.array_sort(F.collect_list(F.struct("depth", "key", "total"))).alias("p"))
    last, earlier = F.element_at("p", -1), Window.partitionBy("conv_id").orderBy("piece")
    pieces = pieces.select(F.col("conv_id").alias("owner"), (F.col("piece") * PIECE).alias("above"), F.col("p.key").alias("path"), F.col("p.total").alias("sums"),
                           F.lag(last["key"], 1, ROOT).over(earlier).alias("root"), F.coalesce(F.lag(last["total"]).over(earlier), F.lit(0)).alias("start"))
    # Conversations may share whole pieces; the last key of a piece stands for all before it.
    columns = ["owner", "above", "path", "sums", "root", "start", "met"]
    one = pieces.withColumn("met", F.lit(0)).groupBy(F.element_at("path", -1).alias("_end")).agg(F.min(F.struct(*columns)).alias("p"))
    left = materialize(one.select("p.*"), "paths", columnar=False)
    nodes = left.select("owner", "above", F.lit(0).alias("top"), F.lit(0).alias("bottom"), F.col("path").alias("keys"), F.col("sums").alias("totals"),
                        F.col("root").alias("parent"), F.col("start").alias("before"), F.lit("").alias("handle")).limit(0)
    empty = True
    while True:
        # The first open length of a search lies at the highest bit in which its two ends differ; each step lowers it.
        bits = left.agg(F.max(F.col("met").bitwiseXOR(F.size("path")))).first()[0]
        if bits is None:
            return nodes
        found = materialize(_locate(left, nodes, 0 if empty else bits.bit_length()), "found", columnar=False)
        empty = False
        # An edge is cut where paths leave it or end.
        cuts = found.where("length > top AND length < bottom").groupBy(F.element_at("edge", -1).alias("_end")).agg(F.collect_set("length").alias("cuts"))
        ends = F.array_sort(F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array("bottom")))
        span = F.transform("ends", lambda end, i: F.struct(F.when(i == 0, F.col("top")).otherwise(F.get("ends", i - 1)).alias("from"), end.alias("to")))
        begin, size = F.col("s.from") - F.col("top"), F.col("s.to") - F.col("s.from")
        cut = nodes.join(cuts, F.element_at("keys", -1) == F.col("_end"), "left").withColumn("ends", ends).withColumn("s", F.explode(span)).select(
            "owner", "above", F.col("s.from").alias("top"), F.col("s.to").alias("bottom"), F.slice("keys", begin + 1, size).alias("keys"),
            F.slice("totals", begin + 1, size).alias("totals"), F.coalesce(F.get("keys", begin - 1), "parent").alias("parent"),
            F.coalesce(F.get("totals", begin - 1), "before").alias("before"))
        # One path for each point and turn by which paths leave.
        leaving = found.where(F.size("path") > F.col("length")).withColumn("met", F.col("length")).select(*columns)
        turn, met = F.get("path", F.col("met")).alias("_turn"), F.col("met")
        chosen = materialize(leaving.groupBy(turn).agg(F.min_by(F.struct(*columns), F.struct(F.xxhash64("owner", "above"), "owner")).alias("p")).select("p.*"),
                             "chosen", columnar=False)
        added = chosen.select("owner", "above", met.alias("top"), F.size("path").alias("bottom"), F.slice("path", met + 1, F.size("path")).alias("keys"),
                              F.slice("sums", met + 1, F.size("path")).alias("totals"), F.coalesce(F.get("path", met - 1), "root").alias("parent"),
                              F.coalesce(F.get("sums", met - 1), "start").alias("before"))
        handle = F.get("keys", _middle(F.col("top"), F.col("bottom")) - F.col("top") - 1)
        nodes = materialize(cut.unionByName(added).withColumn("handle", handle), "trie", columnar=False)
        left = leaving.join(chosen.select("owner", "above"), ["owner", "above"], "left_anti").select(*columns)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct openings of conversations as a tree, and the conversations that end at each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by number, NULL
    first, ties by a hash of their content; a NULL role or text counts as empty, and rows without a ``conv_id`` don't count.
    ``conversations`` may name further ``conv_id`` that have no turns. Without conversations both tables are empty.

    The first table has a row per opening: ``node`` and ``parent`` (keys), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless openings below or at it) and ``saved_tokens``
    (characters that would be stored once instead of again for each member, over all openings below or at it).
    The second has ``(node, conv_id)`` for every conversation.
    """
    prefixes = materialize(turn_prefixes(turns), "prefixes", columnar=False)
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    last = prefixes.groupBy("conv_id").agg(F.max_by("key", "depth").alias("node"))
    ends = materialize(everyone.where("conv_id IS NOT NULL").distinct().join(last, "conv_id", "left").select(
        F.coalesce("node", F.lit(ROOT)).alias("node"), "conv_id"), "ends", columnar=False)

    distinct = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    paths = materialize(prefixes.join(distinct.drop("node"), "conv_id"), "distinct", columnar=False)
    trie = build_trie(paths).withColumn("end", F.element_at("keys", -1))
    children = trie.groupBy(F.col("parent").alias("end")).agg(F.count(F.lit(1)).alias("n_children"))

    # Every distinct conversation meets the compacted nodes on its way. What an edge saves is counted by its owner alone.
    nodes = trie.select("end", "owner", "before").join(children, "end", "left")
    met = materialize(paths.select("conv_id", "depth", F.col("key").alias("end"), "n", "total").join(nodes, "end"), "met", columnar=False)
    leaf = met.where("n_children IS NULL").select("conv_id", F.lit(1).alias("leaf"))
    sizes = materialize(met.join(leaf, "conv_id", "left").groupBy("end").agg(
        F.sum("n").alias("n_convs"), F.min("conv_id").alias("first"), F.count("leaf").alias("n_leaves"), F.max("n_children").alias("n_children")),
        "sizes", columnar=False)
    saved = F.when(F.col("owner") == F.col("conv_id"), (F.col("n_convs") - 1) * (F.col("total") - F.col("before"))).otherwise(0)
    saving = met.join(sizes.select("end", "n_convs"), "end").select("end", "conv_id", (-F.col("depth")).alias("upward"), saved.alias("own"), saved.alias("so_far"))
    below = materialize(_running(saving, "conv_id", "upward", {"so_far": "sum"}).groupBy("end").agg(F.sum(F.col("so_far") - F.col("own")).alias("below")),
                        "below", columnar=False)
    root = ends.groupBy(F.lit(0).alias("depth")).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))

    # Expand each edge into its turns, which have the same members.
    first = sizes.select(F.col("end").alias("parent"), F.col("first").alias("parent_conv_id")).unionByName(
        root.select(F.lit(ROOT).alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    whole = trie.join(sizes, "end").join(below, "end").join(first, "parent")
    turn = whole.select("*", F.posexplode("keys").alias("i", "node"))
    inside, top = F.col("node") != F.col("end"), F.col("i") == 0
    total_above = F.when(top, F.col("before")).otherwise(F.get("totals", F.col("i") - 1))
    openings = materialize(turn.select(
        "node", F.when(top, F.col("parent")).otherwise(F.get("keys", F.col("i") - 1)).alias("parent"), F.col("first").alias("conv_id"),
        (F.col("above") + F.col("top") + F.col("i") + 1).alias("depth"), F.when(top, F.col("parent_conv_id")).otherwise(F.col("first")).alias("parent_conv_id"), "n_convs",
        F.when(inside, 1).otherwise(F.coalesce("n_children", F.lit(0))).cast("long").alias("n_children"), "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * (F.element_at("totals", -1) - total_above)).alias("saved_tokens")), "openings", columnar=False)

    # The root's row sums up its children's.
    tops = openings.where("depth = 1").groupBy(F.lit(0).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    none = F.lit(None).cast("long")
    top_row = root.join(tops, "depth", "left").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), "conv_id", F.col("depth").cast("long"), none.alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    return openings.unionByName(top_row), ends


def member_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the SHA-256 of the ascending conversation numbers that end at a node, joined by commas.

    A task reads its nodes' numbers in order and keeps only a digest, so a conversation repeated very often needs no list.
    """
    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch["node"], batch["conv_id"], strict=True):
                if key != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(digest, "node string, ends_sha256 string")
