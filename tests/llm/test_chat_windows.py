"""Windows of chat turns keep to their budget; all turns are made up."""

import random
import re

from pyspark.sql import functions as F

from pubtrace.llm.chat_windows import TOKEN, TURN_TOKENS, chat_windows, read_turns


def cost(text):
    return len(re.findall(TOKEN, text)) + TURN_TOKENS


def test_windows_keep_to_the_budget(spark):
    rng, budget = random.Random(4), 200
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], " ".join(["word"] * rng.randrange(0, 400 if c == 9 else 80)))
            for c in range(40) for t in range(rng.randrange(1, 60))]
    # System turns that leave no room, or hardly any.
    rows += [(100 + n, t, "user" if t else "system", " ".join(["word"] * (3 if t else n))) for n in (190, 195, 196, 300) for t in range(5)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat_windows(df, budget=budget, history=60).select("conv_id", "window", "n_repeated", read_turns(F.col("formatted")).alias("turns")).collect()
    system = {c: cost(text) for c, t, role, text in rows if role == "system"}
    own_tokens = 0
    for w in windows:
        own = [cost(turn["text"]) for turn in w["turns"][w["n_repeated"]:] if turn["role"] != "system"]
        repeated = sum(cost(turn["text"]) for turn in w["turns"][:w["n_repeated"]] if turn["role"] != "system")
        head, own_tokens = system.get(w["conv_id"], 0), own_tokens + sum(own)
        assert repeated <= 60
        assert head + repeated + sum(own) <= budget or len(own) == 1 or head >= budget
        if w["window"] and head:
            assert w["turns"][0]["role"] == "system"
    assert own_tokens == sum(cost(text) for *_, role, text in rows if role != "system")
    assert sum(len(w["turns"]) > w["n_repeated"] + 1 for w in windows) > len(windows) / 3
