"""Near-duplicate texts: a Jaccard join on word shingles through an LSH forest.

Texts with the same words are one entry from the start. Every other pair is searched for in a forest: each
tree puts the entries that share a prefix of minimum hashes into one bucket. The prefix is as long as it can
be for the trees together to find the wanted share of all similar pairs. All pairs of a bucket are checked on
the texts' actual shingles, each pair in the first bucket that it shares. A large bucket is cut into blocks,
and every two blocks are compared in a task of their own. A task returns one row for each linked text, not for
each pair, so the results grow with the texts, however many are alike. Groups are the connected texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.llm.words import mix, slices
from pubtrace.operators.graph import SALTS, connected_components
from pubtrace.session import checkpoint_dir, materialize

TREES, DEPTH = 16, 8
#: Most texts and words of a block, on average.
BLOCK_TEXTS, BLOCK_WORDS = 512, 250_000
_RANDOM = np.random.default_rng(5)
_SALTS = _RANDOM.integers(0, 2**64, TREES * DEPTH, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix that pairs of this similarity share in at least one tree with chance ``recall``."""
    return max((k for k in range(1, DEPTH + 1) if 1 - (1 - similarity**k) ** TREES >= recall), default=1)


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in slices(batch.column(1)):
            hashes = t.hashes(fold_case=True)
            first = np.searchsorted(t.text_of, np.arange(len(t) + 1))
            place = np.arange(len(hashes)) - first[t.text_of]
            shingles, begin = t.shingles(hashes, size)
            of = np.searchsorted(t.text_of[begin], np.arange(len(t) + 1))
            some, any_word = np.flatnonzero(np.diff(of)), np.flatnonzero(np.diff(first))
            copies = [np.zeros(len(t), np.uint64) for _ in range(2)]
            for k, sums in enumerate(copies):
                if len(any_word):
                    sums[any_word] = np.add.reduceat(mix(hashes + np.uint64(k + 1) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1))), first[any_word])
            least = np.zeros((len(some), TREES * DEPTH), ">u4")
            if len(some):
                for k in range(TREES * DEPTH):
                    least[:, k] = np.minimum.reduceat((shingles ^ _SALTS[k]) * _FACTORS[k], of[some]) >> np.uint64(32)
            trees = pa.Array.from_buffers(pa.binary(DEPTH * 4), len(some) * TREES, [None, pa.py_buffer(least.tobytes())]).cast(pa.binary())
            ends = np.zeros(len(t) + 1, np.int32)
            ends[some + 1] = TREES
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(t.row, len(t)), pa.array(np.diff(first)), *(pa.array(x.view(np.int64)) for x in copies),
                                              pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), trees)], ["doc_id", "n_words", "copy_a", "copy_b", "trees"])


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for t in slices(texts):
        shingles, begin = t.shingles(t.hashes(fold_case=True), size)
        out += [np.unique(x) for x in np.split(shingles, np.searchsorted(t.text_of[begin], np.arange(1, len(t))))]
    return out


def _common(values: np.ndarray, owner: np.ndarray, n: int, width: int = 2048) -> np.ndarray:
    """How many values each two of ``n`` owners share; no owner has a value twice."""
    _, place, often = np.unique(values, return_inverse=True, return_counts=True)
    shared = often > 1
    inside = np.flatnonzero(shared[place])
    column = np.cumsum(shared)[place[inside]] - 1
    order = np.argsort(column)
    column, row = column[order], owner[inside[order]]
    out = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), width):
        start, end = np.searchsorted(column, (low, low + width))
        held = np.zeros((n, int(column[end - 1]) - low + 1), np.float32)
        held[row[start:end], column[start:end] - low] = 1
        out += held @ held.T
    return out.astype(np.float64)


def _block_links(block: pa.Table, size: int, similarity: float) -> pa.Table:
    """The linked texts of two blocks: each with the least text it is connected to here, and its number of links."""
    block = block.take(np.unique(block["entry"].to_numpy(), return_index=True)[1]).combine_chunks()
    entry, side, earlier = block["entry"].to_numpy(), block["side"].to_numpy(), block["earlier"].combine_chunks()
    owner = np.repeat(np.arange(len(entry)), earlier.value_lengths().to_numpy())
    # Pairs that share an earlier bucket are compared there.
    new = _common(earlier.flatten().to_numpy(), owner, len(entry)) == 0
    np.fill_diagonal(new, False)
    if block["low"][0] != block["high"][0]:
        new &= side[:, None] != side
    some = np.flatnonzero(new.any(axis=1))
    sets = _shingle_sets(block["text"].take(some).combine_chunks(), size) if len(some) else []
    entry, lengths = entry[some], np.array([len(x) for x in sets], np.int64)
    common = _common(np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(some)), lengths), len(some))
    linked = new[np.ix_(some, some)] & (common >= similarity * (lengths[:, None] + lengths - common))
    least, before = np.arange(len(some)), None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(before, np.where(linked, before, len(some)).min(axis=1, initial=len(some)))
    links = linked.sum(axis=1)
    return pa.table({"entry": entry[links > 0], "key": entry[least[links > 0]], "links": links[links > 0]})


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text; other columns are ignored) by near-equal text.

    Returns doc_id, class_id (the least doc_id of its group) and n_links. Texts are linked if the sets of
    their ``size``-word shingles have a Jaccard similarity of at least ``similarity``; case doesn't count.
    n_links counts a text's copies and all other texts that it is linked to, whatever the size of its group;
    a text with copies counts once. Texts of fewer than ``size`` words only match copies; null texts and texts
    without words match nothing.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(lambda b: _signatures(b, size), "doc_id long, n_words long, copy_a long, copy_b long, trees array<binary>"), "signatures")
    worded = signed.filter("n_words > 0")
    entries = materialize(worded.groupBy("copy_a", "copy_b").agg(
        F.min("doc_id").alias("entry"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"), F.first("trees").alias("trees")), "entries")
    prefix = prefix_length(similarity, recall)
    forest = entries.select("entry", "n_words", F.posexplode("trees").alias("tree", "signature")).select(
        "entry", "n_words", "tree", F.xxhash64("tree", F.substring("signature", 1, prefix * 4)).alias("bucket"), F.pmod(F.xxhash64("entry"), F.lit(SALTS)).cast("int").alias("salt"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_words") / BLOCK_WORDS)).cast("int")
    buckets = forest.groupBy("bucket").agg(F.count("*").alias("n"), blocks.alias("blocks")).filter("n > 1").select("bucket", "blocks", F.explode(F.array(*map(F.lit, range(SALTS)))).alias("salt"))
    # Buckets and texts grow with the documents, so neither is ever broadcast.
    shared = materialize(forest.join(buckets.hint("merge"), ["bucket", "salt"]).groupBy("entry").agg(F.collect_list(F.struct("tree", "bucket", "blocks")).alias("buckets")), "buckets")
    member = texts.withColumnRenamed("doc_id", "entry").join(shared.hint("merge"), "entry").select("entry", "text", "buckets", F.explode("buckets").alias("in"))
    side = F.pmod(F.xxhash64("entry", F.lit(1)), F.col("in.blocks")).cast("int")
    placed = member.select("entry", "text", F.col("in.bucket").alias("bucket"), side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("in.blocks") - 1)).alias("other"),
                           F.transform(F.filter("buckets", lambda b: b["tree"] < F.col("in.tree")), lambda b: b["bucket"]).alias("earlier"))
    compared = placed.select("entry", "text", "bucket", "side", "earlier", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    links = materialize(compared.groupBy("bucket", "low", "high").applyInArrow(lambda block: _block_links(block, size, similarity), "entry long, key long, links long"), "links")
    groups = connected_components(links, "entry", "key")
    degrees = links.groupBy("entry").agg(F.sum("links").alias("linked"))
    classes = (entries.select("copy_a", "copy_b", "entry", "copies").join(groups, "entry", "left").join(degrees, "entry", "left")
               .select("copy_a", "copy_b", F.coalesce("component", "entry").alias("class_id"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    alone = signed.filter("n_words = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return worded.select("doc_id", "copy_a", "copy_b").join(classes, ["copy_a", "copy_b"]).select("doc_id", "class_id", "n_links").unionByName(alone)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all ``documents`` by near-equal text."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
