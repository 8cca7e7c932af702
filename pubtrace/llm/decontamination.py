"""Benchmark decontamination by spaced seeds: finds test passages in training texts, also with words changed.

A seed is the hash of some of the words in a short window; a mask says which, and the words in its gaps may
differ. Seeds of the benchmark and of the training texts are joined. A small filter, made from the benchmark's
seeds, first removes nearly all training seeds that can't match. Around each match the two passages are then
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.llm.words import Texts, mix, slices
from pubtrace.session import materialize

#: Places in a window whose words count. Wherever a fifth of the words of a passage of 13 to 20 words is changed, one of them fits.
MASKS = ((0, 1, 2, 3, 5, 7), (0, 1, 3, 4, 5, 6), (0, 1, 3, 4, 7, 9), (0, 2, 7, 8, 9, 10))
#: For items that are shorter than every mask.
SHORT_MASK = (0, 1, 2, 3, 4)
SHORT_WORDS = min(mask[-1] for mask in MASKS)
#: The filter has 2**24 to 2**28 bits (32 MB), and at least 128 for each seed in between, so that few other seeds pass.
LEAST_BITS, MOST_BITS = 24, 28


def seeds(texts: Texts, hashes: np.ndarray, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """First word and value of every seed of ``texts``, from the hashes of their words; ``short`` adds those for short items."""
    places, values = [], []
    for number, mask in enumerate((*MASKS, SHORT_MASK) if short else MASKS, 1):
        n = len(hashes) - mask[-1]
        if n > 0:
            value = np.full(n, number, np.uint64)
            for step in mask:
                value = value * np.uint64(0xD1342543DE82EF95) + hashes[step:step + n]
            whole = np.flatnonzero(texts.text_of[:n] == texts.text_of[mask[-1]:])
            places.append(whole)
            values.append(mix(value[whole]))
    return (np.concatenate(places), np.concatenate(values)) if places else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _slots(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return values >> np.uint64(64 - width), (values >> np.uint64(8)) & np.uint64((1 << width) - 1)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in slices(batch.column(1)):
            hashes = t.hashes(fold_case=True)
            places, values = seeds(t, hashes, short=True)
            first = np.searchsorted(t.text_of, np.arange(len(t) + 1))
            masked = len(places) - max(0, int((np.diff(first) - SHORT_MASK[-1]).clip(0).sum()))
            used = (np.arange(len(places)) < masked) | (np.diff(first)[t.text_of[places]] <= SHORT_WORDS)
            places, values = places[used], values[used]
            words = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(hashes.view(np.int64)))
            order = np.argsort(t.text_of[places], kind="stable")
            places, values = places[order], values[order]
            per_text = np.searchsorted(t.text_of[places], np.arange(len(t) + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array((places - first[t.text_of[places]]).astype(np.int32)), pa.array(values.view(np.int64))], ["at", "seed"])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(t.row, len(t)), words, pa.ListArray.from_arrays(per_text, pairs)], ["item_id", "words", "seeds"])


def _seed_filter(found: DataFrame) -> np.ndarray:
    """Bits set by the seeds, in words of 64: at most 2**22 rows come to the driver, whatever the benchmark's size."""
    width = min(MOST_BITS, max(LEAST_BITS, (128 * found.count()).bit_length()))
    slots = F.explode(F.array(F.shiftrightunsigned("seed", 64 - width), F.shiftright("seed", 8).bitwiseAND(F.lit((1 << width) - 1))))
    rows = found.select(slots.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).toPandas()
    out = np.zeros(1 << (width - 6), np.uint64)
    out[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _suspects(batches: Iterator[pa.RecordBatch], bits: np.ndarray, margin: int, short: bool) -> Iterator[pd.DataFrame]:
    """Stretches of training texts around seeds that pass the filter, with those seeds."""
    width = (64 * len(bits)).bit_length() - 1
    for batch in batches:
        ids, rows = batch.column(0), []
        for t in slices(batch.column(1)):
            hashes = t.hashes(fold_case=True)
            places, values = seeds(t, hashes, short)
            inside = np.ones(len(values), bool)
            for slot in _slots(values, width):
                inside &= (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            order = np.flatnonzero(inside)[np.argsort(places[inside], kind="stable")]
            if not len(order):
                continue
            places, values = places[order], values[order]
            text = t.text_of[places]
            for hits in np.split(np.arange(len(places)), np.flatnonzero((np.diff(text) > 0) | (np.diff(places) > 2 * margin)) + 1):
                k = text[hits[0]]
                low, high = np.searchsorted(t.text_of, (k, k + 1))
                start, end = max(low, places[hits[0]] - margin), min(high, places[hits[-1]] + margin)
                rows.append((ids[t.row + int(k)].as_py(), int(start - low), hashes[start:end].view(np.int64), [
                    {"at": int(p - start), "seed": int(v)} for p, v in zip(places[hits], values[hits].view(np.int64), strict=True)]))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "start", "words", "seeds"]), preserve_index=False, schema=pa.schema([
            ("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())])))]))


def longest_overlap(text: np.ndarray, item: np.ndarray, shift: int, least_words: int, equal_share: float) -> tuple[int, int, int]:
    """The longest stretch of ``item``, laid on ``text`` from ``shift`` on, of whose words ``equal_share`` are equal.

    Returns its first word in the text, its words and its equal words. Changed words at its ends are left out
    as long as ``least_words`` remain.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    if high <= low:
        return 0, 0, 0
    same = text[low + shift:high + shift] == item[low:high]
    sums = np.concatenate([[0.0], np.cumsum(same)]) - equal_share * np.arange(len(same) + 1)
    # A stretch has enough equal words if the sum at its end isn't below that at its start.
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-9)
    end = int((np.arange(len(sums)) - starts).argmax())
    start = int(starts[end])
    while end - start > least_words and not same[end - 1]:
        end -= 1
    while end - start > least_words and not same[start]:
        start += 1
    return low + shift + start, end - start, int(same[start:end].sum())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, equal_share: float = 0.8) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text): a row for each document and item.

    Reported are overlaps of at least ``least_words`` words, or the whole item if it is shorter, of which
    ``equal_share`` are equal; the longest of each pair is returned as first_word, n_words and n_equal. Case
    doesn't count. Items of five or six words are only found with five equal words in a row. Shorter items are
    never searched for, since clean texts hold them too. Null and empty texts have no overlaps. Other columns are
    ignored.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _item_seeds, "item_id long, words array<long>, seeds array<struct<at:int,seed:long>>"), "items")
    known = items.select("item_id", F.inline("seeds"))
    bits = docs.sparkSession.sparkContext.broadcast(_seed_filter(known))
    length = F.size("words")
    longest, short = items.agg(F.max(length), F.max(length.between(len(SHORT_MASK), SHORT_WORDS))).first()
    margin = (longest or 0) + MASKS[-1][-1] + 1
    near = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _suspects(batches, bits.value, margin, bool(short)), "doc_id long, start long, words array<long>, seeds array<struct<at:int,seed:long>>"), "suspects")
    hits = near.select("doc_id", "start", F.inline("seeds")).withColumnRenamed("at", "place")
    pairs = hits.join(known, "seed").select("doc_id", "start", "item_id", (F.col("place") - F.col("at")).alias("shift")).distinct()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                least = min(least_words, len(r.item))
                first, n, equal = longest_overlap(r.words, r.item, r.shift, least, equal_share)
                if n >= least:
                    rows.append((r.doc_id, r.item_id, r.start + first, n, equal))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    both = pairs.join(near.select("doc_id", "start", "words"), ["doc_id", "start"]).join(items.select("item_id", F.col("words").alias("item")), "item_id")
    found = both.mapInPandas(compare, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("at"), "n_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.at")).alias("first_word"), "best.n_words", "best.n_equal")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every passage of ``benchmark`` in all ``documents``."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
