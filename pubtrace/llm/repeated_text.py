"""Removes byte strings that repeat across documents, exactly, through suffix arrays of shards.

A string of ``LENGTH`` bytes occurs in two documents only if both have the same anchor in it: the place with
the least hash of its next few bytes. So texts are cut into overlapping fragments, one for each anchor, that
hold all strings the anchor stands for. Anchors that only one document has are dropped after a shuffle of
their hashes; the other fragments go to the shard of their anchor. There, a suffix array brings equal strings
together, permuted common prefixes tell where they end, and each gets the least document that holds it.
No shard needs another, and a shard's size follows from the number of shards, not from the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.llm.suffix_arrays import shared_prefixes, suffix_array
from pubtrace.llm.words import Texts, mix, slices

LENGTH, SEED = 50, 16
SHARD_BYTES, PACKED_BYTES, ARRAY_BYTES = 1 << 24, 1 << 22, 1 << 19
_PLACE = np.uint64(28)


def _anchors(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first string, number of strings and hash of every anchor of ``t``, in order."""
    n, width = len(t.data), LENGTH - SEED + 1
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = t.hashes_between(np.arange(n - SEED + 1), np.arange(SEED, n + 1))
    # The least of each window, and of equal ones the first: running minima from both sides of blocks.
    packed = (hashes >> _PLACE << _PLACE) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(packed) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(packed)] = packed
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = n - LENGTH + 1
    least = np.minimum(after[:strings], before[width - 1:width - 1 + strings]) & np.uint64((1 << 28) - 1)
    inside = np.zeros(strings + 1, np.int32)
    sizes = np.diff(t.bounds)
    whole = sizes >= LENGTH
    np.add.at(inside, t.bounds[:-1][whole], 1)
    np.add.at(inside, t.bounds[1:][whole] - LENGTH + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside[:-1]))
    first = np.flatnonzero(np.concatenate([[True], (np.diff(least[valid].astype(np.int64)) != 0) | (np.diff(valid) > 1)])) if len(valid) else valid
    start = valid[first]
    # The least hashes of windows are all small; mixed again, they spread over the shards.
    return np.searchsorted(t.bounds, start, "right") - 1, start, np.diff(np.append(first, len(valid))), mix(hashes[least[start].astype(np.int64)])


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """First and last (exclusive) place of each run of equal values."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return list(zip([0, *cuts], [*cuts, len(values)], strict=True)) if len(values) else []


def _together(column: pa.Array) -> Iterator[list[Texts]]:
    """Slices of a column in groups of about ``PACKED_BYTES``."""
    group, size = [], 0
    for t in slices(column):
        group.append(t)
        size += len(t.data)
        if size >= PACKED_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _hash_rows(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pd.DataFrame]:
    """For each shard, the anchors' hashes by document, packed for about ``PACKED_BYTES`` of text at a time.

    The upper half of a hash gives its shard, so only the lower half is sent. Anchors that agree by chance
    only add fragments that match nothing.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for texts in _together(batch.column(1)):
            found = [(t.row, *_anchors(t)) for t in texts]
            doc, value = np.concatenate([ids[row + text] for row, text, *_ in found]), np.concatenate([hashes for *_, hashes in found])
            order = np.lexsort((value, doc, _shard(value, shards)))
            doc, value = doc[order], value[order]
            new = np.concatenate([[True], (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])])[:len(value)]
            doc, value = doc[new], value[new]
            shard, rows = _shard(value, shards), []
            for a, b in _runs(shard):
                own = _runs(doc[a:b])
                rows.append((int(shard[a]), np.array([doc[a + x] for x, _ in own]).tobytes(), np.array([y - x for x, y in own], np.int32).tobytes(), value[a:b].astype(np.uint32).tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "docs", "counts", "hashes"])


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one shard, each document's hashes that another document has too, a row each."""
    doc = np.repeat(np.frombuffer(b"".join(rows["docs"]), np.int64), np.frombuffer(b"".join(rows["counts"]), np.int32))
    value = np.frombuffer(b"".join(rows["hashes"]), np.uint32)
    order = np.argsort(value, kind="stable")
    same = value[order][1:] == value[order][:-1]
    other = same & (doc[order][1:] != doc[order][:-1])
    group = np.cumsum(np.concatenate([[0], ~same]))[:len(value)]
    shared = np.zeros(len(value) + 1, bool)
    shared[group[1:][other]] = True
    keep = order[shared[group]]
    return pd.DataFrame({"doc_id": doc[keep], "anchor": value[keep].view(np.int32)})


def _fragments(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pd.DataFrame]:
    """The fragments of shared anchors, packed by shard: document, place, bytes and the anchor's hash."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for texts in _together(batch.column(1)):
            parts = []
            for t in texts:
                text, start, strings, hashes = _anchors(t)
                for a, b in _runs(text):
                    row = t.row + int(text[a])
                    if (shared := batch.column(2)[row].values) is not None:
                        hit = a + np.flatnonzero(np.isin(hashes[a:b].astype(np.uint32), shared.to_numpy().view(np.uint32)))
                        parts += [(ids[row], int(start[k] - t.bounds[text[a]]), int(hashes[k]), t.data[start[k]:start[k] + strings[k] + LENGTH - 1].tobytes()) for k in hit]
            if parts:
                doc, place, value, content = zip(*parts, strict=True)
                value = np.array(value, np.uint64)
                order = np.argsort(value)
                doc, place, size = np.array(doc, np.int64)[order], np.array(place, np.int32)[order], np.array([len(c) for c in content], np.uint8)[order]
                shard = _shard(value[order], shards)
                yield pd.DataFrame([(int(shard[a]), doc[a:b].tobytes(), place[a:b].tobytes(), size[a:b].tobytes(), value[order[a:b]].astype(np.uint32).tobytes(), b"".join(content[k] for k in order[a:b]))
                                    for a, b in _runs(shard)], columns=["shard", "docs", "places", "sizes", "hashes", "content"])


def _least_documents(content: list[bytes], doc: np.ndarray) -> np.ndarray:
    """For each string of each fragment in turn, the least document with that string among all fragments."""
    data = np.frombuffer(b"".join(content), np.uint8)
    size = np.array([len(c) for c in content])
    # A separator sorts before all bytes; strings that hold one are left out.
    of = np.repeat(np.arange(len(content)), size)
    text = np.zeros(len(data) + len(content), np.uint16)
    text[np.arange(len(data)) + of] = data.astype(np.uint16) + 1
    order = suffix_array(text, 257, LENGTH)
    start = np.cumsum(size + 1) - size - 1
    whole = np.zeros(len(text), bool)
    at = np.repeat(start, size - LENGTH + 1) + np.arange((size - LENGTH + 1).sum()) - np.repeat(np.cumsum(size - LENGTH + 1) - (size - LENGTH + 1), size - LENGTH + 1)
    whole[at] = True
    owner = np.zeros(len(text), np.int64)
    owner[at] = np.repeat(doc, size - LENGTH + 1)
    raw = np.zeros(len(text), np.uint8)
    raw[np.arange(len(data)) + of] = data
    shares = shared_prefixes(raw, order, LENGTH)
    order = order[whole[order]]
    groups = np.flatnonzero(~shares[order] | (np.arange(len(order)) == 0))
    least = np.zeros(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.append(groups, len(order))))
    return least[at]


def _removed(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one shard, the spans that a smaller document has too: document, and place * 256 + length."""
    doc, place, size, value = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in (("docs", np.int64), ("places", np.int32), ("sizes", np.uint8), ("hashes", np.uint32)))
    data, ends = b"".join(rows["content"]), np.cumsum(size, dtype=np.int64)
    size = size.astype(np.int64)
    order, out, at = np.argsort(value, kind="stable"), [], 0
    bytes_before = np.cumsum(size[order])
    while at < len(order):
        end = int(np.searchsorted(bytes_before, (bytes_before[at - 1] if at else 0) + ARRAY_BYTES, "right"))
        end = int(np.searchsorted(value[order], value[order[min(max(end, at + 1), len(order)) - 1]], "right"))
        part, at = order[at:end], end
        # Equal fragments take part once, for the least of their documents.
        numbers: dict[bytes, int] = {}
        number = np.array([numbers.setdefault(data[ends[k] - size[k]:ends[k]], len(numbers)) for k in part])
        least = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(least, number, doc[part])
        strings = np.array([len(c) for c in numbers]) - LENGTH + 1
        found, first = _least_documents(list(numbers), least), np.cumsum(strings) - strings
        count = strings[number]
        row = np.repeat(np.arange(len(part)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        gone = found[first[number[row]] + step] < doc[part[row]]
        row, step = row[gone], step[gone]
        if len(row):
            begin = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(step) != 1)])
            a = np.flatnonzero(begin)
            b = np.append(a[1:], len(row)) - 1
            out.append(np.stack([doc[part[row[a]]], (place[part[row[a]]] + step[a]) * 256 + step[b] - step[a] + LENGTH]))
    spans = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
    spans = spans[:, np.lexsort(spans[::-1])]
    return pd.DataFrame({"id": spans[0], "span": spans[1]})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in batch.itertuples(index=False):
            data = np.frombuffer((text or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if spans is not None and len(spans):
                first, length = np.divmod(np.asarray(spans, np.int64), 256)
                np.add.at(change, first, 1)
                np.add.at(change, first + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each row of ``docs`` (doc_id, text) what a document with a smaller id has too.

    Removed is every byte covered by a string of 50 bytes (UTF-8) that also starts in such a document; strings
    are judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (the bytes that stay, in order; a character may be cut). Null and short texts stay as they are.
    Other columns are ignored; ids must be unique, and a text may have up to 256 MB.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(total // SHARD_BYTES) + 1
    anchors = texts.mapInArrow(lambda b: _arrow(_hash_rows(b, shards)), "shard long, docs binary, counts binary, hashes binary")
    shared = anchors.groupBy("shard").applyInPandas(_repeated, "doc_id long, anchor int").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # Both joins shuffle the texts in the same way, so Spark does it once.
    marked = texts.join(shared.withColumnRenamed("doc_id", "id").hint("merge"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "anchors")
    fragments = marked.mapInArrow(lambda b: _arrow(_fragments(b, shards)), "shard long, docs binary, places binary, sizes binary, hashes binary, content binary")
    spans = fragments.groupBy("shard").applyInPandas(_removed, "id long, span long").groupBy("id").agg(F.collect_list("span").alias("spans"))
    return texts.join(spans.hint("merge"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _arrow(frames: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
    for frame in frames:
        yield pa.RecordBatch.from_pandas(frame, preserve_index=False)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats from all ``documents``; what stays is returned as a digest."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")
