"""Quality rules: an ordered list of readable threshold rules, learned from labelled text statistics.

Text statistics are counted for every document. From labelled documents, sequential covering learns
rules for bad texts: each rule is grown condition by condition on two thirds of the rows and pruned
on the last third, then the rows it covers are set aside and the next rule is learned. The list
becomes one conditional Spark expression; the first rule that fits decides, and texts that no rule
fits are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubtrace.llm.words import mix, slices

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: What rules compare: each a ratio of two counts.
RATIOS = {"symbols_per_word": ("n_symbols", "n_words"), "chars_per_word": ("word_chars", "n_words"),
          "repeated_share": ("n_repeat_words", "n_words"), "duplicate_lines_per_word": ("n_dup_lines", "n_words"),
          "capitals_per_char": ("n_capitals", "word_chars"), "marks_per_word": ("n_marks", "n_words")}


def _marked(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _CAPITAL, _MARK = _marked(SYMBOLS), _marked(bytes(range(65, 91))), _marked(b"!?")


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: np.zeros(batch.num_rows, np.int64) for name in COUNTS}
        for t in slices(batch.column(1)):
            at = slice(t.row, t.row + len(t))
            out["n_words"][at] = np.bincount(t.text_of, minlength=len(t))
            out["word_chars"][at] = t.count(t.inside & ((t.data & 0xC0) != 0x80))
            for name, table in (("n_symbols", _SYMBOL), ("n_capitals", _CAPITAL), ("n_marks", _MARK)):
                out[name][at] = t.count(table[t.data])
            keys, first = t.shingles(t.hashes(), 3)
            keys = mix(keys ^ mix(t.text_of[first].astype(np.uint64)))
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            twice = np.zeros(len(keys), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            covered = np.zeros(len(t.starts), bool)
            for k in range(3):
                covered[first[twice] + k] = True
            out["n_repeat_words"][at] = np.bincount(t.text_of[covered], minlength=len(t))
            raw = t.data.tobytes()
            out["n_dup_lines"][at] = [_duplicate_lines(raw[a:b]) for a, b in zip(t.bounds[:-1], t.bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out.values())], ["doc_id", *COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text of ``docs`` (doc_id, text; other columns are ignored), one row for each row.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines
    with a word that equal an earlier line; n_repeat_words: words inside three-word windows that occur
    twice or more in the text; n_capitals: letters A-Z; n_marks: exclamation and question marks. A null
    or empty text has zeros throughout.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _count, "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS))


def base_failed() -> Column:
    """Texts under 50 words, or with over half their words in repeated windows, fail before any rule."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``ratio`` at least (``above``) or at most ``threshold``."""

    ratio: str
    above: bool
    threshold: float

    def covers(self, ratios: dict[str, np.ndarray]) -> np.ndarray:
        x = ratios[self.ratio]
        return x >= self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        top, bottom = RATIOS[self.ratio]
        x = F.col(top) / F.greatest(F.col(bottom), F.lit(1))
        return x >= self.threshold if self.above else x <= self.threshold


def _covers(rule: list[Condition], ratios: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.covers(ratios)
    return out


def learn_rules(ratios: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, least_precision: float = 0.9,
                least_rows: int = 5) -> list[list[Condition]]:
    """Rules for bad rows, in order: learned by sequential covering, each at least ``least_precision`` right."""
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    test = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and (bad & left & ~test).sum() >= least_rows:
        rule: list[Condition] = []
        covered = left & ~test
        while (covered & ~bad).any():
            p, n = (covered & bad).sum(), covered.sum()
            best, gain = None, 1e-9
            for name, x in ratios.items():
                for threshold in np.unique(np.quantile(x[covered & bad], np.linspace(0, 1, 33))):
                    for above in (True, False):
                        inside = covered & ((x >= threshold) if above else (x <= threshold))
                        hits, size = (inside & bad).sum(), inside.sum()
                        if hits >= least_rows and (g := hits * (np.log2(hits / size) - np.log2(p / n))) > gain:
                            best, gain = Condition(name, above, float(threshold)), g
            if best is None:
                break
            rule.append(best)
            covered &= best.covers(ratios)

        def worth(k: int, rule: list[Condition] = rule, rows: np.ndarray = left & test) -> tuple[float, int]:
            inside = _covers(rule[:k], ratios, len(bad)) & rows
            hits = (inside & bad).sum()
            return (2 * hits - inside.sum()) / max(1, inside.sum()), -k

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=worth)]
        inside = _covers(rule, ratios, len(bad)) & left
        if (inside & bad).sum() < least_precision * inside.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[list[Condition]]:
    """Learn rules from at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; rows with nulls are passed over). Documents that
    fail the base rule are left out. Without labels there are no rules.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality")).dropna()
              .orderBy(F.xxhash64("_id"), "_id", "_quality").limit(max_rows))
    rows = docs.join(F.broadcast(chosen.select(F.col("_id").alias("doc_id"))), "doc_id", "left_semi")
    found = (text_statistics(rows).filter(~base_failed()).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").select("_quality", *COUNTS).toPandas())
    if found.empty:
        return []
    ratios = {name: (found[a] / found[b].clip(lower=1)).to_numpy() for name, (a, b) in RATIOS.items()}
    return learn_rules(ratios, found["_quality"].to_numpy() == 0)


def decision(rules: list[list[Condition]]) -> Column:
    """One conditional expression for the whole list: false where a rule fits first, else true."""
    out = None
    for rule in rules:
        fits = rule[0].column()
        for condition in rule[1:]:
            fits &= condition.column()
        out = F.when(fits, False) if out is None else out.when(fits, False)
    return F.lit(True) if out is None else out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Statistics of every document, ``base_failed``, and ``kept``: false if that or a learned rule rejects it."""
    rules = fit_rules(docs, labels, max_rows)
    return text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & decision(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every row of ``documents`` by rules learned from ``labels``."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
