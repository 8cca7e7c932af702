"""Mixing sources to target weights: exact quotas, spread evenly over output shards.

The texts of each source are laid on a line in random order. A target that is larger than the source
takes the whole line once or twice, and the rest from its start, so that each source gives its target to
the word and at most one text is cut. The lines are divided into blocks. A splitting tree deals the blocks
of all sources to the shards: at each node a multivariate hypergeometric draw decides how many blocks of
each source go left. A permutation of the block numbers then says which blocks those are, and every shard
is put into a random order of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, gcd

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubtrace.llm.columns import free_name
from pubtrace.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
ROWS_IN_BIN = 50_000


def word_count(text: Column) -> Column:
    """Number of words; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Split ``share`` times all sizes by weight; what goes over ``most`` times a size is dealt out again."""
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def shard_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source (column) go to each shard (row); all shards get as many in total, within one."""
    random = np.random.default_rng(seed)
    out = np.zeros((shards, len(blocks)), np.int64)

    def split(first: int, last: int, pool: np.ndarray) -> None:
        if last - first == 1:
            out[first] = pool
            return
        middle = (first + last) // 2
        take = int(pool.sum()) * (middle - first) // (last - first)
        left = random.multivariate_hypergeometric(pool, take, method="marginals")
        split(first, middle, left)
        split(middle, last, pool - left)

    split(0, shards, np.asarray(blocks, np.int64))
    return out


def _text(value: str | None) -> str:
    return "CAST(NULL AS STRING)" if value is None else f"CAST(unhex('{value.encode().hex()}') AS STRING)"


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = 4_096, shard_words: int = 50_000_000, seed: int = 7) -> DataFrame:
    """Say for each row of ``docs`` (doc_id, source, text) how often and where the mix takes it.

    Sources, in order of code points with null last, get ``weights`` in turn. Returns doc_id, size (words),
    source_size, target, and ``draws``: for each copy in the mix the words taken from the text's start, the
    shard, and the place in it. Texts without words are never drawn. The same rows give the same mix.

    One row per source reaches the driver; texts are read once and only their sizes are shuffled.
    """
    spark = docs.sparkSession
    sizes = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
                        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id")), "sizes")
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                    key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    if not totals:
        return sizes.select("doc_id", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"),
                            F.expr("CAST(array() AS array<struct<words:bigint,shard:int,place:bigint>>)").alias("draws"))
    targets = source_targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    takes = [round(t) for t in targets]
    blocks = [(t // r["size"]) * ceil(r["size"] / block_words) + ceil(t % r["size"] / block_words) if r["size"] else 0 for t, r in zip(takes, totals, strict=True)]
    shards = min(max(1, sum(blocks)), ceil(max(1, sum(takes)) / shard_words))
    ends = np.cumsum(shard_quotas(blocks, shards, seed), axis=0)
    rows = []
    for i, (row, target, take, n) in enumerate(zip(totals, targets, takes, blocks, strict=True)):
        step = int(0.618 * n) | 1
        while gcd(step, max(1, n)) > 1:
            step += 1
        rows.append(f"({_text(row['source'])}, {row['size']}L, {target!r}D, {take}L, {n}L, {step}L, array({', '.join(f'{x}L' for x in ends[:, i])}))")
    plan = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(name, source_size, target, take, blocks, step, ends)")

    # A running sum over each source in order of the key: within bins of a bounded number of rows, then over the bins.
    bits = max(1, ceil(np.log2(max(r["n"] for r in totals) / ROWS_IN_BIN + 1)))
    binned = sizes.withColumn("bin", F.shiftrightunsigned("key", 64 - bits))
    before = binned.groupBy("source", "bin").agg(F.sum("size").alias("in_bin")).select(
        F.col("source").alias("name"), F.col("bin").alias("at"),
        (F.sum("in_bin").over(Window.partitionBy("source").orderBy("bin")) - F.col("in_bin")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source", "bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    line = (binned.withColumn("within", within)
            .join(before, F.col("source").eqNullSafe(F.col("name")) & (F.col("bin") == F.col("at"))).drop("name")
            .join(plan, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("start", F.col("before") + F.col("within") - F.col("size")))
    # Pass number p covers the words from p times the source's size on.
    words = "least(size, greatest(0L, take - p * source_size - start))"
    block = f"(p * CAST(ceil(source_size / {block_words}) AS BIGINT) + start DIV {block_words})"
    rank = f"CAST((CAST({block} AS DECIMAL(20,0)) * step) % blocks AS BIGINT)"
    draws = F.expr(f"""filter(transform(sequence(0, {ceil(most)}), p -> struct(
        {words} AS words,
        CASE WHEN {words} > 0 THEN size(filter(ends, e -> e <= {rank})) END AS shard,
        xxhash64({seed + 1}, doc_id, p) AS place)), d -> d.words > 0)""")
    return line.select("doc_id", "size", "source_size", "target", draws.alias("draws"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: columns of ``docs``, a row for each copy, with ``shard`` and ``place``; texts cut as drawn.

    Rows are partitioned by shard and sorted by place. Columns of ``docs`` named like these two are replaced. A column
    ``n_chars`` follows the cut texts.
    """
    key, size, draw = (free_name(docs, name) for name in ("_id", "_size", "_draw"))
    drawn = mix_sources(docs, **options).filter(F.size("draws") > 0).select(F.col("doc_id").alias(key), F.col("size").alias(size), F.explode("draws").alias(draw))
    pieces = F.regexp_extract_all(F.col("text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    words = F.col(f"{draw}.words")
    cut = F.when(words < F.col(size), F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")).otherwise(F.col("text"))
    mixed = (docs.join(drawn, F.col("doc_id") == F.col(key)).withColumn("text", cut)
             .withColumns({"shard": F.col(f"{draw}.shard"), "place": F.col(f"{draw}.place")}))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.when(words < F.col(size), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return mixed.drop(key, size, draw).repartition("shard", F.pmod("place", F.lit(64))).sortWithinPartitions("shard", "place")


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the default mix takes from every row of ``documents``."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("taken", taken)
