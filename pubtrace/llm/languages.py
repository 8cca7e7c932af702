"""Language identification by unigrams of word pieces, summed over all ways to segment a text.

Each language has its own probabilities for the pieces of one fixed public vocabulary. A word's
probability is the sum over all its segmentations into pieces, found by a forward pass; a text's is the
product over its words. The probabilities are learned by expectation maximisation, in which every
segmentation counts by how likely it is. A text gets the language that makes it most likely.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
VOCABULARY = "piece_bpe_32k.model"
LONGEST_PART = 32
_WORD = re.compile(r"[^\W\d_]+")
_WORDS_KEPT = 400_000


def read_pieces(folder: str | None = None) -> list[str]:
    """Pieces of letters in the public vocabulary, each once and in small letters; U+2581 marks a word's start.

    ``folder`` holds the tokenizer files; by default the environment variable TOKENIZER_DIR names it.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=str(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)))
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.lstrip("▁") and _WORD.fullmatch(p.lstrip("▁")) and "▁" not in p[1:]})


def numbered(pieces: list[str]) -> dict[str, int]:
    """The number of each piece, from 1; strings that only begin pieces have 0."""
    return {p[:n]: 0 for p in pieces for n in range(1, len(p))} | {p: i for i, p in enumerate(pieces, 1)}


def words_of(text: str | None) -> list[str]:
    """Words of letters in small letters, each with a mark at its start; long ones in parts of ``LONGEST_PART``."""
    out = []
    words = _WORD.findall((text or "").lower())
    if not all(map(str.isalpha, words)):  # signs such as ½ count as word characters but aren't letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    for word in words:
        word = f"▁{word}"
        out += [word] if len(word) <= LONGEST_PART else [word[i:i + LONGEST_PART] for i in range(0, len(word), LONGEST_PART)]
    return out


@dataclass
class Lattice:
    """All pieces inside a list of words: word, start, end and piece number of each; number 0 is a single unknown character."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: list[str], numbers: dict[str, int]) -> Lattice:
        found = array("i")
        for w, word in enumerate(words):
            n = len(word)
            for i in range(n):
                found.extend((w, i, i + 1, numbers.get(word[i], 0)))
                for j in range(i + 2, n + 1):
                    if (k := numbers.get(word[i:j])) is None:
                        break
                    if k:
                        found.extend((w, i, j, k))
        edges = np.frombuffer(found, np.int32).reshape(-1, 4)
        return cls(*edges.T, np.array([len(w) for w in words], np.int32))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed chance of each word's first characters, by word, place and language."""
        sums = np.zeros((len(self.lengths), self.lengths.max(initial=0) + 1, chances.shape[1]))
        sums[:, 0] = 1
        order = np.argsort(self.end, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(self.end[order])) + 1):
            if len(at):
                np.add.at(sums[:, self.end[at[0]]], self.word[at], sums[self.word[at], self.start[at]] * chances[self.piece[at]])
        return sums

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """Summed chance of what follows each place of each word."""
        sums = np.zeros((len(self.lengths), self.lengths.max(initial=0) + 1, chances.shape[1]))
        sums[np.arange(len(self.lengths)), self.lengths] = 1
        order = np.argsort(-self.start, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(self.start[order])) + 1):
            if len(at):
                np.add.at(sums[:, self.start[at[0]]], self.word[at], sums[self.word[at], self.end[at]] * chances[self.piece[at]])
        return sums

    def whole(self, sums: np.ndarray) -> np.ndarray:
        """Chance of each whole word, from ``forward``."""
        return sums[np.arange(len(self.lengths)), self.lengths]


@dataclass
class LanguageModel:
    """Languages, the numbers of pieces (see ``numbered``), and the chance of each piece (row) in each language (column)."""

    languages: list[str]
    numbers: dict[str, int]
    chances: np.ndarray

    def scores(self, texts: pd.Series, known: dict[str, int], table: list[np.ndarray]) -> pd.DataFrame:
        """Language and certainty of each text; ``known`` and ``table`` keep the words seen before."""
        words = [words_of(t) for t in texts]
        new = [w for w in dict.fromkeys(w for text in words for w in text) if w not in known]
        if new:
            lattice = Lattice.of(new, self.numbers)
            table.append(np.log(lattice.whole(lattice.forward(self.chances))))
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            table[:] = [np.concatenate(table)]
        names, sure = [], []
        for text in words:
            if not text or not self.languages:
                names.append(UNKNOWN)
                sure.append(0.0)
                continue
            total = table[0][[known[w] for w in text]].sum(axis=0)
            best = int(total.argmax())
            names.append(self.languages[best])
            sure.append(float(1 / np.exp(total - total[best]).sum()))
        return pd.DataFrame({"language": names, "score": sure})


def _pieces_of_batches(texts: pd.Series, characters: int = 500_000) -> Iterator[pd.Series]:
    """Runs of texts with about so many characters in all, or one longer text."""
    run = texts.str.len().fillna(0).cumsum() // characters
    for _, part in texts.groupby(run):
        yield part


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            for part in _pieces_of_batches(texts):
                counts = Counter(w for text in part for w in words_of(text))
                yield pd.DataFrame({"language": language, "word": list(counts.keys()), "n": list(counts.values())})


def fit_languages(docs: DataFrame, pieces: list[str], most_rows: int = 1_500, rounds: int = 4) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, language), by hash of the id at most about ``most_rows`` of each language.

    Rows with a null are passed over. Every round is a Spark job over the sample's word counts; what comes
    to the driver is one number for each piece and language.
    """
    spark, numbers = docs.sparkSession, numbered(pieces)
    docs = docs.dropna()
    sizes = {r["language"]: r["count"] for r in docs.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], numbers, np.zeros((len(pieces) + 1, 0)))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("language") == name, min(1.0, most_rows / sizes[name])).otherwise(share)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    words = (sample.select("language", "text").mapInPandas(_word_counts, "language string, word string, n long")
             .groupBy("language", "word").agg(F.sum("n").alias("n")).checkpoint())
    order = {name: i for i, name in enumerate(languages)}
    shared = spark.sparkContext.broadcast(numbers)
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))

    def expected(chances: np.ndarray):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(chances)
            for batch in batches:
                lattice = Lattice.of(list(batch["word"]), shared.value)
                before, after = lattice.forward(chances), lattice.backward(chances)
                column = batch["language"].map(order).to_numpy()[lattice.word]
                at = np.arange(len(column))
                through = before[lattice.word, lattice.start][at, column] * chances[lattice.piece, column] * after[lattice.word, lattice.end][at, column]
                weight = through / lattice.whole(before)[lattice.word, column] * batch["n"].to_numpy()[lattice.word]
                np.add.at(total, (lattice.piece, column), weight)
            piece, column = total.nonzero()
            yield pd.DataFrame({"piece": piece, "language": column, "n": total[piece, column]})
        return count

    for _ in range(rounds):
        found = words.mapInPandas(expected(chances), "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full_like(chances, 0.01)
        counts[found["piece"], found["language"]] += found["n"]
        chances = counts / counts.sum(axis=0)
    return LanguageModel(languages, numbers, chances)


def language_of(model: LanguageModel, spark: SparkSession, text: str = "text") -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for each text; ``und`` and 0 without any letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        table: list[np.ndarray] = []
        for texts in batches:
            parts = []
            for part in _pieces_of_batches(texts):
                if len(known) > _WORDS_KEPT:
                    known.clear()
                    table.clear()
                parts.append(shared.value.scores(part, known, table))
            yield pd.concat(parts) if parts else pd.DataFrame({"language": pd.Series(dtype=str), "score": pd.Series(dtype=float)})

    return identify(F.col(text).cast("string"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def fit_on(docs: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Learn from the documents (doc_id, text, lang) that aren't held out."""
    return fit_languages(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", F.col("lang").alias("language")), read_pieces(vocabulary))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every row of ``documents`` from its text alone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(fit_on(docs), spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
