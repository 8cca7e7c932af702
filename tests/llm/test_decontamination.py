"""Benchmark passages with changed words, and short items, on made-up texts."""

import random
from itertools import combinations

import pytest

from pubtrace.llm.decontamination import MASKS, find_leaks

WORDS = "amber basil cedar delta ember fjord grove hazel inlet jetty knoll larch mango nadir onyx pearl quartz raven slate".split()


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n)]


@pytest.mark.parametrize("n", range(13, 21))
def test_a_mask_fits_wherever_words_are_changed(n):
    for changed in combinations(range(n), n // 5):
        assert any(not any(start + place in changed for place in mask) for mask in MASKS for start in range(n - mask[-1]))


def test_passages_with_a_fifth_of_the_words_changed(spark):
    rng, items, rows = random.Random(1), {n: prose(n, n) for n in range(15, 25)}, []
    for n, item in items.items():
        for k in range(30):
            words = list(item)
            for place in rng.sample(range(1, n - 1), n // 5):
                words[place] = "other"
            rows.append((100 * n + k, " ".join([*prose(1000 + k, 30), *words, *prose(2000 + k, 30)])))
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i // 100) for i, _ in rows}


def test_short_items_are_found_whole(spark):
    items = {n: prose(50 + n, n) for n in range(1, 13)}
    docs = [(n, " ".join([*prose(70, 20), *item, *prose(71, 20)])) for n, item in items.items()] + [(99, " ".join(prose(72, 200))), (100, None), (101, "")]
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in found} == {(n, n, 20, n) for n in range(5, 13)}
