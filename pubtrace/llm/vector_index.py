"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Each half of the vectors has its own centroids, and a vector is filed in the cell of its two nearest ones. A query
opens cells by the sum of its inner products with both centroids, taken from a heap, until it has seen a given share
of all vectors. The vectors of opened cells are then ranked by their true inner product.

How large that share must be depends on the data, so it is measured on a bounded sample, in which a query's nearest
few stand for its nearest ones among all vectors. Every vector is filed, whatever the sample.

Equal vectors are one entry with its smallest ids, so a vector repeated very often is as cheap as any other. Cells are
packed into regions of limited size, large cells into several, and queries into groups of limited size: a task ranks
one group against one region.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubtrace.operators.skew import hot_keys, salted_join
from pubtrace.session import materialize

REGION = 8192  # entries a task ranks at once
STRIP = 512  # queries whose products with a region are in memory together


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * vectors @ centroids.T, axis=1)


def _centroids(vectors: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """``n`` centroids by Lloyd's algorithm; an empty one stays where it was."""
    centroids = vectors[rng.choice(len(vectors), n, replace=False)]
    for _ in range(12):
        near = _nearest_centroid(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, vectors)
        counts = np.bincount(near, minlength=n)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


@dataclass
class Codebook:
    """Centroids of the vectors' two halves, and the share of all vectors that a query should see."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cell number."""
        half = self.first.shape[1]
        return _nearest_centroid(vectors[:, :half], self.first) * len(self.second) + _nearest_centroid(vectors[:, half:], self.second)

    def products(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each query's halves with their centroids."""
        half = self.first.shape[1]
        return queries[:, :half] @ self.first.T, queries[:, half:] @ self.second.T


def fit_codebook(sample: np.ndarray, n_entries: int, k: int, recall: float, seed: int = 7) -> Codebook:
    """Fit centroids to a sample of ``n_entries`` vectors and find the share to open for ``recall`` of the ``k`` nearest."""
    rng = np.random.default_rng(seed)
    # About 50 vectors a cell, and at most 256 centroids, so that tables of one number per cell stay small.
    n = min(max(int((n_entries / 50) ** 0.5), 1), 256, len(sample))
    half = (sample.shape[1] + 1) // 2
    book = Codebook(_centroids(sample[:, :half], n, rng), _centroids(sample[:, half:], n, rng), 1.0)
    cells = book.cells(sample)
    sizes = np.bincount(cells, minlength=n * n)
    nearest = min(max(-(-k * len(sample) // n_entries), 1), len(sample) - 1)
    if nearest < 1:
        return book
    seen = []
    for q in rng.choice(len(sample), min(400, len(sample)), replace=False):
        product = sample @ sample[q]
        product[q] = -np.inf
        one, two = book.products(sample[q][None])
        order = np.argsort(-(one[0][:, None] + two[0]).ravel(), kind="stable")
        opened = np.empty(n * n)
        opened[order] = np.cumsum(sizes[order]) / len(sample)
        seen.append(opened[cells[np.argpartition(-product, nearest - 1)[:nearest]]])
    book.share = float(np.quantile(np.concatenate(seen), recall, method="higher"))
    return book


def opened_cells(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
    """Cells by falling sum of a query's products with their centroids, until they hold ``enough`` vectors.

    The heap holds one candidate per centroid of the first half that has been reached: its best unopened partner.
    """
    first, second = np.argsort(-one, kind="stable").tolist(), np.argsort(-two, kind="stable").tolist()
    ones, twos = one[first].tolist(), two[second].tolist()
    heap, cells, seen = [(-ones[0] - twos[0], 0, 0)], [], 0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cell = first[i] * len(second) + second[j]
        if sizes[cell]:
            cells.append(cell)
            seen += sizes[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (-ones[i] - twos[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-ones[i + 1] - twos[0], i + 1, 0))
    return cells


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` of the vectors that can be compared.

    Left out are NULL ids and vectors that are NULL, all zero or hold a NULL or non-finite number, and vectors of any
    length but the most common one (the shorter of two as common).
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select(vectors[key].alias("id"), vectors[vector].alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def nearest_vectors(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, recall: float = 0.95,
                    sample_size: int = 20_000) -> DataFrame:
    """The ``k`` nearest other rows found for each query row: ``(query_id, rank, id, score)``, ties to smaller ids.

    ``is_query`` picks the queries by a condition on the column ``id``. ``score`` is the inner product in double precision.
    ``recall`` is the share of true neighbours to aim at; centroids and the share of cells to open are fitted on at most
    ``sample_size`` vectors. See ``usable`` for the rows that take no part. Ids are taken as unique.
    """
    rows = materialize(usable(vectors, key, vector), "vectors")
    spark, code = rows.sparkSession, F.xxhash64("vector").alias("code")
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    # The limit on ranks applies before the shuffle too, so copies beyond it aren't sent.
    entries = materialize(rows.withColumn("copy", smallest).where(F.col("copy") <= k + 1).groupBy("vector").agg(
        F.array_sort(F.collect_list("id")).alias("ids")).select(F.get("ids", F.lit(0)).alias("entry"), "ids", "vector", code), "entries")
    out = "query_id long, rank int, id long, score double"
    n_entries = entries.count()
    if not n_entries:
        return spark.createDataFrame([], out)
    sample = entries.orderBy(F.xxhash64("entry"), "entry").limit(sample_size).select("vector").toArrow()
    book = fit_codebook(_matrix(sample["vector"]), n_entries, k, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(book.cells(_matrix(batch["vector"])), pa.int32())],
                                                 names=["entry", "ids", "vector", "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    filed = materialize(entries.select("entry", "ids", "vector").mapInArrow(file, f"entry long, ids array<long>, vector {kind}, cell int"), "cells")
    sizes = np.zeros(len(book.first) * len(book.second), np.int64)
    for r in filed.groupBy("cell").count().collect():  # one row per cell: at most 256 * 256
        sizes[r["cell"]] = r["count"]
    regions, parts = _regions(sizes)

    # Each distinct query vector is searched once.
    queries = rows.where(is_query).select("id", "vector", code)
    lookup = entries.select(F.col("code").alias("_code"), F.col("vector").alias("_vector"), "entry")
    asked = materialize(salted_join(queries, lookup, "code", "_code", "inner", hot_keys(queries.select("code"), "code")).where(
        "vector = _vector").select("id", "entry"), "queries", columnar=False)
    distinct = filed.join(asked.select("entry").distinct(), "entry", "left_semi").select("entry", "vector")
    groups = asked.select("entry").distinct().count() // REGION + 1
    enough = max(book.share * n_entries, k + 1)

    def open_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sizes.tolist()
        for batch in batches:
            for start in range(0, len(batch), STRIP):
                part = batch.slice(start, STRIP)
                if not len(part):
                    continue
                row, region, cells = [], [], []
                for i, (one, two) in enumerate(zip(*book.products(_matrix(part["vector"])), strict=True)):
                    opened: dict[int, list[int]] = {}
                    for cell in opened_cells(one, two, known, enough):
                        for r in range(regions[cell], regions[cell] + parts[cell]):
                            opened.setdefault(r, []).append(cell)
                    row += [i] * len(opened)
                    region += opened.keys()
                    cells += opened.values()
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(region, pa.int32()), pa.array(cells, pa.list_(pa.int32()))],
                                                 names=["entry", "vector", "region", "cells"])

    group = F.pmod(F.xxhash64("entry"), F.lit(groups)).cast("int")
    searches = distinct.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "entry").mapInArrow(
        open_cells, f"entry long, vector {kind}, region int, cells array<int>").withColumn("group", group)
    where = spark.createDataFrame([(c, int(regions[c]), int(parts[c])) for c in np.flatnonzero(sizes).tolist()], "cell int, region int, parts int")
    placed = filed.join(F.broadcast(where), "cell").withColumn("region", (F.col("region") + F.pmod(F.xxhash64("entry"), F.col("parts"))).cast("int")).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select("entry", "ids", "vector", "cell", "region", "group")

    def rank(asking: pa.Table, region: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if len(asking) and len(region):
            vectors, cell, ids = _matrix(region["vector"]), region["cell"].to_numpy(), region["ids"].combine_chunks()
            entry = region["entry"].to_numpy()
            order = np.argsort(entry)
            vectors, cell, entry, ids = vectors[order], cell[order], entry[order], ids.take(pa.array(order))
            known, column = np.unique(cell, return_inverse=True)
            for start in range(0, len(asking), STRIP):
                part = asking.slice(start, STRIP)
                lists = part["cells"].combine_chunks()
                opened = np.zeros((len(part), len(known)), bool)
                query = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                which = lists.flatten().to_numpy()
                place = np.minimum(np.searchsorted(known, which), len(known) - 1)
                here = known[place] == which
                opened[query[here], place[here]] = True
                score = np.where(opened[:, column], _matrix(part["vector"]) @ vectors.T, -np.inf)
                # Entries stand by id, so a stable order gives ties to smaller ids.
                best = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
                value = np.take_along_axis(score, best, 1)
                row, col = np.nonzero(value > -np.inf)
                found[0].append(part["entry"].to_numpy()[row])
                found[1].append(value[row, col])
                found[2].append(best[row, col])
        if not found[0]:
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        query, value, best = map(np.concatenate, found)
        return pa.table({"query": query, "score": value, "ids": ids.take(pa.array(best))})

    by = ["region", "group"]
    near = searches.groupBy(*by).cogroup(placed.groupBy(*by)).applyInArrow(rank, "query long, score double, ids array<long>")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.get("ids", F.lit(0))))
    top = near.withColumn("place", place).where(F.col("place") <= k + 1)
    listed = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("minus"), i.alias("id")))))
    lists = top.groupBy("query").agg(F.slice(F.array_sort(listed), 1, k + 1).alias("near"))
    joined = salted_join(asked, lists, "entry", "query", "inner", hot_keys(asked.select("entry"), "entry"))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return joined.select(F.col("id").alias("query_id"), F.posexplode(others).alias("i", "n")).select(
        "query_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("n.id").alias("id"), (-F.col("n.minus")).alias("score"))


def _regions(sizes: np.ndarray) -> tuple[list[int], list[int]]:
    """Each cell's first region, and over how many it is spread: regions hold about ``REGION`` vectors."""
    first, parts, region, filled = [], [], 0, 0
    for size in sizes.tolist():
        if filled and filled + size > REGION:
            region, filled = region + 1, 0
        first.append(region)
        parts.append(max(-(-size // REGION), 1))
        if parts[-1] > 1:
            region, filled = region + parts[-1], 0
        else:
            filled += size
    return first, parts


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    found = nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding", F.col("id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
