"""Periodic runs against their definition, word by word, on small texts made up for the test."""

import random

import pytest

from pubtrace.llm.periodic_runs import periodic_runs


def _expected(words, least, times):
    """All stretches with a period that can't be extended, smallest period each."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(least, times * q):
                found.setdefault((start, i - start), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def _check(spark, texts, least=6, times=4):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic_runs(rows, least=least, times=times).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = _expected(words, least, times)
        assert [tuple(r) for r in got[i]["runs"]] == want, text
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        assert got[i]["folded"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i]["n_words"] == len(words)
    return got


@pytest.mark.parametrize("least,times", [(6, 4), (5, 3), (12, 5), (1, 3)])
def test_runs_match_definition(spark, least, times):
    rng = random.Random(least)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", " b a a a a a a\tb ", "é ü " * 9 + "é", "x " * 3000]
    for _ in range(400):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randrange(60))]
        unit = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))]
        words[rng.randrange(len(words) + 1):0] = unit * rng.randint(2, 7) + unit[:rng.randrange(len(unit))]
        texts.append(" ".join(words + rng.choice([[], words, unit * 5])))
    got = _check(spark, texts, least, times)
    assert sum(len(r["runs"]) for r in got.values()) > 300


def test_table_without_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
