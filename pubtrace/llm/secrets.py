"""Secret scans: known shapes, and any other long string that is as random as a key.

Known shapes are assignments to names such as ``password``, cloud access keys and long hexadecimal
strings. Beyond them, each long token whose characters fit an encoding (hexadecimal, base 32, 36, 62 or 64;
the first three in either case) goes through three tests: a chi-squared test for even use of the alphabet, a
runs test for changes between kinds of characters, and the serial correlation of neighbouring characters. For
each encoding it is known what random keys and what written names give. The tests ask how far a token is from
written ones, and count by how far apart the two are in that encoding and length. The joint significance is
compared with a limit that keeps the share of written tokens among the findings below a given rate over the
whole table; longer tokens, on which the tests have more to go by, get a larger part of it.
"""

from __future__ import annotations

from collections.abc import Callable
from math import e, log10
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubtrace.llm.columns import free_name

#: (kind, pattern, group that has a least length, that length), in the order of the result.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
KINDS = tuple(kind for kind, *_ in KNOWN) + ("random",)
#: A long run of such characters with a digit in it, from its start.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
#: Letters that are rare in written words: random keys use them as often as others.
RARE, RARE_WRITTEN = "JQXZKVWYjqxzkvwy", 0.05


class Encoding(NamedTuple):
    """Shares that the tests go by: of equal pairs, rare letters and changes of kind in random keys; of equal pairs and changes, and the serial correlation, in written names."""

    pattern: str
    equal: float
    rare: float
    changes: float
    written_equal: float
    written_changes: float
    written_serial: float


#: The first that fits counts.
ENCODINGS = (
    Encoding(r"^(?:[0-9A-F]+|[0-9a-f]+)$", 1 / 16, 0.0, 0.47, 1 / 16, 0.10, 0.4),
    Encoding(r"^(?:[A-Z2-7]+|[a-z2-7]+)=*$", 1 / 32, 8 / 32, 0.30, 0.06, 0.10, 0.4),
    Encoding(r"^(?:[A-Z0-9]+|[a-z0-9]+)$", 1 / 36, 8 / 36, 0.40, 0.06, 0.10, 0.4),
    Encoding(r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+$", 1 / 62, 16 / 62, 0.62, 0.045, 0.33, 0.2),
    Encoding(r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+=*$", 1 / 64, 16 / 64, 0.63, 0.045, 0.34, 0.0),
)
#: Places between characters of different kinds: capitals, small letters, others.
CHANGE = r"(?<=[A-Z])(?![A-Z]|$)|(?<=[a-z])(?![a-z]|$)|(?<=[^A-Za-z])(?=[A-Za-z])"
#: Matches whose places are summed up together, so that the time for a text grows with its matches, not with their square.
PIECE = 256
MOST_BINS = 3_000
SPAN = "struct<start:int,rank:int,end:int>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _located(text: Column, pattern: str, rank: int, group: int, least: int) -> Column:
    """Places of all matches whose ``group`` has ``least`` characters: what lies between matches gives their starts."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits, measured = (F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)), F.length) for g in (0, group))
    steps = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), measured.alias("measured"))
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")

    def place(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + s["hit"]).alias("end"))
        return F.struct((start + F.coalesce(s["hit"], F.lit(0))).alias("at"), F.when(s["measured"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def places(steps: Column) -> Column:
        def piece(done: Column, k: Column) -> Column:
            part = F.aggregate(F.slice(steps, k * PIECE + 1, F.lit(PIECE)), F.struct(done["at"].alias("at"), none.alias("spans")), place)
            return F.aggregate(F.array(part), done, lambda d, p: F.struct(p["at"].alias("at"), F.concat(d["pieces"], F.array(p["spans"])).alias("pieces")))

        start = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<array<{SPAN}>>)").alias("pieces"))
        return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / PIECE).cast("int")), start, piece, lambda done: F.flatten(done["pieces"]))

    found = _once(steps, places)
    return F.when(text.rlike(pattern), found).otherwise(none)


def known_spans(text: Column) -> Column:
    """All strings of known shapes: start, rank of the kind and end (exclusive), sorted; kinds may overlap."""
    return F.sort_array(F.concat(*(_located(text, pattern, rank, group, least) for rank, (_, pattern, group, least) in enumerate(KNOWN))))


def _measures(bare: Column, chars: Column) -> Column:
    """What the tests look at: length, equal pairs, rare letters, changes of kind and serial correlation."""
    n = F.length(bare).cast("double")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(F.size(F.filter(chars, lambda x: x == c)).cast("double"), F.lit(2.0)))
    rare = n - F.length(F.translate(bare, RARE, ""))

    def serial(values: Column) -> Column:
        spread = F.aggregate(values, F.lit(0.0), lambda a, v: a + v * v)
        together = F.aggregate(F.zip_with(F.slice(values, F.lit(2), F.size(values)), F.slice(values, F.lit(1), F.size(values) - 1), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return together / F.greatest(spread, F.lit(1e-9))

    places = F.transform(chars, lambda c: F.instr(F.lit(ALPHABET), c).cast("double"))
    centred = _once(places, lambda values: _once(F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / n, lambda mean: F.transform(values, lambda v: v - mean)))
    return F.struct(n.alias("n"), ((squares - n) / 2).alias("equal"), rare.alias("rare"), F.regexp_count(bare, F.lit(CHANGE)).alias("changes"), _once(centred, serial).alias("serial"))


def _distance(known: Encoding, seen: Column) -> Column:
    """How many standard deviations the tests together are from a written name, towards a random key."""
    n = seen["n"]
    pairs = n * (n - 1) / 2

    def distances(equal: Column, rare: Column, changes: Column, serial: Column) -> list[Column]:
        # Chi-squared against an even alphabet grows with the number of equal pairs. In short tokens single characters
        # are too few for it to tell much, so all rare letters together are tested as well.
        return [(pairs * known.written_equal - equal) / F.sqrt(pairs * known.written_equal),
                2 * (F.sqrt(rare + 0.375) - F.sqrt(n * RARE_WRITTEN + 0.375)) if known.rare else F.lit(0.0),
                (changes - (n - 1) * known.written_changes) / F.sqrt((n - 1) * known.written_changes * (1 - known.written_changes)),
                (known.written_serial - serial) * F.sqrt(n)]

    weights = F.array(*distances(pairs * known.equal, n * known.rare, (n - 1) * known.changes, F.lit(0.0)))
    tests = F.array(*distances(seen["equal"], seen["rare"], seen["changes"], seen["serial"]))
    return _once(weights, lambda w: F.aggregate(F.zip_with(tests, w, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b) / F.sqrt(F.aggregate(w, F.lit(0.0), lambda a, b: a + b * b)))


def _significance(token: Column) -> Column:
    """Minus log10 of the chance that a written token looks as random, or null where no encoding fits."""
    bare = F.replace(token, F.lit("="))
    seen = _once(F.filter(F.split(bare, ""), lambda c: c != ""), lambda chars: _measures(bare, chars))
    z = _once(seen, lambda seen: F.coalesce(*(F.when(token.rlike(known.pattern), _distance(known, seen)) for known in ENCODINGS)))
    # Half of exp(-z^2 / 2) bounds the normal distribution's tail.
    level = _once(z, lambda z: F.when(z.isNotNull(), log10(2) + F.pow(F.greatest(z, F.lit(0.0)), F.lit(2.0)) / 2 * log10(e)))
    return F.when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), level)


def tested_tokens(text: Column) -> Column:
    """Long tokens that fit an encoding: start, rank, end and ``level``, their significance with its bonus for length."""
    found = F.transform(_located(text, TOKEN, len(KNOWN), 0, 20), lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
        (_once(F.substr(text, s["start"] + 1, s["end"] - s["start"]), _significance) + F.log10((s["end"] - s["start"]) / 40.0)).alias("level")))
    return F.filter(found, lambda s: s["level"].isNotNull())


def significance_limit(docs: DataFrame, rate: float = 0.01) -> float:
    """The least level at which at most ``rate`` of the findings are expected to be written tokens.

    Step-up control over all tokens of ``docs`` (text), from counts by tenth of a level.
    """
    levels = docs.filter(F.col("text").rlike(TOKEN)).select(F.explode(tested_tokens(F.col("text"))).alias("token"))
    bins = levels.groupBy(F.least(F.floor(F.greatest(F.col("token.level"), F.lit(0.0)) * 10), F.lit(MOST_BINS)).alias("bin")).count()
    above = bins.select("bin", F.sum("count").over(Window.orderBy(F.desc("bin"))).alias("above"), F.sum("count").over(Window.partitionBy()).alias("all"))
    least = above.filter(F.col("bin") / 10 >= F.log10(F.col("all") / (F.col("above") * rate))).agg(F.min("bin")).first()[0]
    return float("inf") if least is None else least / 10


def with_secrets(docs: DataFrame, limit: float, name: str) -> DataFrame:
    """Add column ``name``: all secrets of the text (null: empty), sorted by start and kind.

    They are the known shapes, and the random tokens of at least ``limit`` that touch none of those.
    """
    known, random, text = free_name(docs, "known"), free_name(docs, "random"), F.coalesce("text", F.lit(""))
    apart = F.filter(random, lambda s: (s["level"] >= limit) & ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    places = F.transform(apart, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    spans = F.when(F.size(random) > 0, F.sort_array(F.concat(known, places))).otherwise(F.col(known))
    return docs.withColumns({known: known_spans(text), random: tested_tokens(text)}).withColumn(name, spans).drop(known, random)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or each run of overlapping spans, replaced by ``mark``."""
    done = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda d, s: F.struct(
        F.when(s["start"] >= d["at"], F.concat(d["out"], F.substr(text, d["at"] + 1, s["start"] - d["at"]), F.lit(mark))).otherwise(d["out"]).alias("out"),
        F.greatest(d["at"], s["end"]).alias("at")), lambda d: F.concat(d["out"], F.substr(text, d["at"] + 1)))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def scan_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text; a null text is empty): doc_id and ``spans``.

    Two passes over the texts, without a shuffle of them: the first finds the limit for random tokens.
    """
    limit = significance_limit(docs, rate)
    return with_secrets(docs.select("doc_id", "text"), limit, "spans").select("doc_id", "spans")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of every row of ``documents``; places are code points, end exclusive."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    known = F.filter("spans", lambda s: s["rank"] < len(KNOWN))
    counts = {f"n_{kind}": (F.size("spans") - F.size(F.array_remove("spans.rank", rank))).cast("long") for rank, kind in enumerate(KINDS)}
    return found.withColumns(counts | {"base_sha256": F.sha2(_listed(known), 256), "spans": _listed(F.col("spans"))})
