"""Secret scans on keys and names that are made up for the tests."""

import random
import re
import string
import time

from pyspark.sql import functions as F

from pubtrace.llm.secrets import KINDS, known_spans, scan_secrets

UPPER, LOWER, DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
ALPHABETS = {"hex": DIGITS + "ABCDEF", "base32": UPPER + "234567", "small32": LOWER + "234567", "small36": LOWER + DIGITS, "base36": UPPER + DIGITS, "base62": UPPER + LOWER + DIGITS, "base64": UPPER + LOWER + DIGITS + "+/"}
WORDS = "report summary image upload session handler customer invoice number final version backup config service network account monthly travel garden window bridge yellow market history".split()


def name(rng):
    """What people write: joined words with a number."""
    words = [rng.choice(WORDS) for _ in range(rng.randrange(4, 7))]
    form = rng.randrange(4)
    joined = ["".join(words), "".join(words).upper(), "".join(w.capitalize() for w in words), "_".join(w.capitalize() for w in words)][form]
    return joined + str(rng.randrange(1, 99_999))


def test_random_keys_of_every_alphabet_are_found_among_written_names(spark):
    rng = random.Random(8)
    keys = [(k, "".join(rng.choice(chars) for _ in range(32))) for k, chars in ALPHABETS.items() for _ in range(100)]
    rows = [(i, kind, token) for i, (kind, token) in enumerate(keys + [("written", name(rng)) for _ in range(1_500)])]
    df = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    found = scan_secrets(df).filter(F.size("spans") > 0).join(df, "doc_id").groupBy("kind").count()
    counts = dict(map(tuple, found.collect()))
    assert all(counts[kind] >= 90 for kind in ALPHABETS), counts
    assert counts.get("written", 0) <= 0.02 * sum(counts.values()), counts


def test_known_shapes_like_plain_matching(spark):
    rng = random.Random(9)
    parts = ["password", "API_KEY", "api-key", "Token", "secret", "=", ":", " ", "'", '"', "\n", "é", "😀", "AKIA", "ABCDEFGHIJKLMN", "0123456789abcdef", "deadbeef", "Abc/_.+-9", "x" * 12, "A"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)] + [" ".join(["0123456789abcdef"] * 700), "", None]
    rules = [(re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
             (re.compile("AKIA[A-Z0-9]+"), 0, 18), (re.compile("[0-9a-f]+"), 0, 16)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in df.select("doc_id", known_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect():
        text = texts[r["doc_id"]] or ""
        want = sorted((m.start(), rank, m.end()) for rank, (rule, group, least) in enumerate(rules) for m in rule.finditer(text) if len(m.group(group)) >= least)
        assert [tuple(s) for s in r["spans"]] == want
    assert KINDS[:3] == ("assign", "access", "hex")


def test_time_grows_with_the_matches_not_their_square(spark):
    def seconds(n):
        df = spark.createDataFrame([(1, " ".join(["0123456789abcdef"] * n))], "doc_id long, text string")
        start = time.monotonic()
        assert df.select(F.size(known_spans(F.col("text")))).first()[0] == n
        return time.monotonic() - start

    seconds(100)
    assert seconds(40_000) < 10
