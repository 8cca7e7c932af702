"""Chat formatting: conversations as marked-up text windows within a token budget.

Running sums of the turns' tokens cut each conversation into spans of whole turns. Every window starts
with the conversation's system turn, repeats a limited stretch of the turns before it, and then holds
its own turns. The loss mask covers assistant texts, each in one window only: repeated turns are context.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Inside roles and
texts every ``<|`` gets a backslash in between (and one more where there are some), which undoes itself on
reading, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
TOKEN = r"\w+|[^\w\s]"
TURN_TOKENS = 4


def escape(text: Column) -> Column:
    """Text without any ``<|``; ``unescape`` gives the original back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_windows(turns: DataFrame, budget: int = 2_048, history: int = 256) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text; other columns are ignored) into windows.

    Returns conv_id, window (from 0), formatted, n_repeated (turns at its start that an earlier window has
    as its own), and loss (spans of ``formatted``, end exclusive). The budget, less the system turn and the
    history, is the room for a window's own turns. The running sum of tokens is cut into stretches of that
    length; a turn across a cut opens the later stretch if all its turns fit, or else has a window of its own.
    So only a turn that is longer than the room takes a window over the budget, and it stays whole. A system
    turn that leaves little room shortens the history; one of ``budget`` tokens or more is repeated all the same,
    and the room is then ``budget``. Null roles and texts count as empty; turns of equal number go by role, then text, and
    repeated rows stay. Texts are only ever gathered by window.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    tokens = F.regexp_count("text", F.lit(TOKEN)) + TURN_TOKENS
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("n", F.row_number().over(order))
            .withColumn("is_system", (F.col("n") == 1) & (F.col("role") == "system"))
            .withColumn("left", budget - F.first(F.when(F.col("is_system"), tokens).otherwise(0)).over(order))
            .withColumn("history", F.greatest(F.lit(0), F.least(F.lit(history), F.floor(F.col("left") / 2))))
            .withColumn("room", F.when(F.col("left") > 0, F.col("left") - F.col("history")).otherwise(max(1, budget)))
            .withColumn("tokens", F.when(F.col("is_system"), 0).otherwise(tokens).cast("long"))
            .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
            .withColumn("stretch", F.floor(F.greatest(F.col("before") + F.col("tokens") - 1, F.lit(0)) / F.col("room"))))
    # Only the first turn of a stretch can begin before it.
    apart = (F.sum("tokens").over(Window.partitionBy("conv_id", "stretch")) > F.col("room")) & (F.col("before") >= F.col("stretch") * F.col("room"))
    rows = rows.withColumn("span", 2 * F.col("stretch") + apart.cast("long"))
    follow, back = Window.partitionBy("conv_id").orderBy("n"), Window.partitionBy("conv_id").orderBy(F.desc("n"))
    opens = F.coalesce(F.col("span") != F.lag("span").over(follow), F.lit(True))
    rows = (rows.withColumn("opens", opens)
            .withColumn("system", F.when(F.col("opens") & (F.col("n") > 1), F.first(F.when(F.col("is_system"), F.col("text"))).over(follow)))
            .withColumn("next", F.last(F.when(F.col("opens"), F.struct("span", "before")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))))
    own = F.struct("span", F.lit(False).alias("repeated"), "system")
    again = F.struct(F.col("next.span").alias("span"), F.lit(True).alias("repeated"), F.lit(None).cast("string").alias("system"))
    repeats = F.col("next").isNotNull() & ~F.col("is_system") & (F.col("next.before") - F.col("before") <= F.col("history"))
    placed = rows.withColumn("_at", F.explode(F.when(repeats, F.array(own, again)).otherwise(F.array(own))))
    role = F.regexp_replace(escape(F.col("role")), "\n", BREAK)
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    turn = F.struct("n", F.col("_at.repeated").alias("repeated"), ((F.col("role") == "assistant") & ~F.col("_at.repeated")).alias("target"),
                    F.length(head).alias("skip"), F.length(body).alias("length"), F.concat(head, body, F.lit(END)).alias("formatted"))
    system = F.concat(F.lit(START + "system\n"), escape(F.max("_at.system")), F.lit(END))
    windows = placed.groupBy("conv_id", F.col("_at.span").alias("span")).agg(F.sort_array(F.collect_list(turn)).alias("turns"), system.alias("system"))

    spans = F.aggregate("turns", F.struct(F.coalesce(F.length("system"), F.lit(0)).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("spans")),
                        lambda done, t: F.struct((done["at"] + F.length(t["formatted"])).alias("at"), F.when(t["target"], F.concat(done["spans"], F.array(F.struct(
                            (done["at"] + t["skip"]).alias("start"), (done["at"] + t["skip"] + t["length"]).alias("end"))))).otherwise(done["spans"]).alias("spans")),
                        lambda done: done["spans"])
    return windows.select(
        "conv_id", (F.row_number().over(Window.partitionBy("conv_id").orderBy("span")) - 1).alias("window"),
        F.concat(F.coalesce("system", F.lit("")), F.array_join(F.transform("turns", lambda t: t["formatted"]), "")).alias("formatted"),
        (F.size(F.filter("turns", lambda t: t["repeated"])) + F.col("system").isNotNull().cast("int")).alias("n_repeated"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted window holds."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(unescape(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substr(piece, F.length(role) + 2)).alias("text"))

    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_back(windows: DataFrame) -> DataFrame:
    """What the output of ``chat_windows`` says of each conversation, read from the formatted text alone.

    n_turns and turns_sha256: all turns once, in order, each as role, line break, text, line break.
    loss_chars and loss_sha256: the text under the loss masks. formatted_chars: characters of all windows.
    """
    turns = read_turns(F.col("formatted"))
    own = F.slice(turns, F.col("n_repeated") + 1, F.size(turns))
    masked = F.transform("loss", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    parts = windows.select("conv_id", F.struct(
        "window", F.size(own).alias("n"), F.array_join(F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(masked, "").alias("loss"), F.length("formatted").alias("chars")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("part.n").alias("n_turns"), F.sum("part.chars").alias("formatted_chars"))
    said, learned = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
