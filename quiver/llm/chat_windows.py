"""Conversations as training texts of bounded length.

Turns are written with marks around them, cut into windows at turns, and each new
assistant turn is a target of the loss exactly once.  A window starts with the system
turn and repeats a little of what came before it; repeated turns are masked.  All of it
is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048  # tokens of a window
HISTORY = 256  # tokens repeated from the window before
OPENING, BETWEEN, CLOSING = "<s>[", "]\n", "</s>\n"  # around the role and the text of a turn

#: Strings with a meaning to chat templates; a backslash after the first character breaks them in texts.
CONTROLS = r"(<)(/?s>|</?SYS>>)|(\[)(/?INST\])"


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROLS, r"$1$3\\$2$4")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``tokens`` names a column with the number of tokens of each turn as it is written here, marks
    included.  Without it, or where it is null, a turn counts as many tokens as it has bytes: no
    byte-level tokenizer makes more of it, in any script.

    Returns ``conv_id``, ``window``, ``formatted``, and ``turns``: for each turn its ``place`` in
    the conversation, ``role``, ``start`` and ``length`` of its text in ``formatted`` (code points),
    ``repeated`` and ``target`` (under the loss).  Turns are never cut, so a window keeps to the
    budget unless one turn alone takes more than about a quarter of it.  Turns go by ``turn``, then role and text;
    a null turn number comes first.  Null roles and texts count as empty; repeated
    rows are turns of their own.
    """
    step = max(1, (budget - history) // 4)  # two steps of new turns, one for a turn across their end, one for the system turn
    of = Window.partitionBy("conv_id")
    in_order = of.orderBy("place")
    text, role = escaped(F.coalesce("text", F.lit(""))), F.coalesce("role", F.lit(""))
    given = F.col(tokens).cast("long") if tokens else F.lit(None).cast("long")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), given.alias("tokens"))
    opening = F.concat(F.lit(OPENING), F.replace(escaped(F.col("role")), F.lit("]"), F.lit("\\]")), F.lit(BETWEEN))
    rows = rows.withColumn("place", F.row_number().over(of.orderBy("turn", "role", "text")))
    most = F.octet_length(opening) + F.octet_length("text") + len(CLOSING)
    rows = rows.withColumn("tokens", F.coalesce("tokens", most.cast("long")))
    rows = rows.withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens"))
    # each window takes the turns that begin in one stretch of two steps
    rows = rows.withColumn("own", F.floor(F.col("before") / (2 * step)))
    rows = rows.withColumn("next", F.lead("own").over(in_order)).withColumn("last", F.max("own").over(of))
    edge = (F.col("own") + 1) * 2 * step
    follows = F.min(F.when(F.col("next") > F.col("own"), F.col("next"))).over(Window.partitionBy("conv_id", "own"))
    rows = rows.withColumn("follows", follows)
    heads = (F.col("place") == 1) & (F.col("role") == "system")
    repeats = F.when((F.col("before") >= edge - history) & F.col("follows").isNotNull(), F.array("own", "follows"))
    dealt = rows.select(
        "*", F.explode(F.when(heads, F.sequence(F.lit(0).cast("long"), "last")).otherwise(F.coalesce(repeats, F.array("own")))).alias("window")
    )
    inside = Window.partitionBy("conv_id", "window").orderBy("place")
    written = dealt.withColumn("written", F.concat(opening, "text", F.lit(CLOSING)))
    end = F.sum(F.length("written")).over(inside)
    repeated = F.col("window") != F.col("own")
    piece = F.struct(
        "place",
        "role",
        (end - F.length("written") + F.length(opening)).alias("start"),
        F.length("text").alias("length"),
        repeated.alias("repeated"),
        (~repeated & (F.col("role") == "assistant")).alias("target"),
        "written",
    )
    windows = written.withColumn("piece", piece).groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return windows.where(F.exists("pieces", lambda p: ~p["repeated"])).select(
        "conv_id",
        "window",
        F.array_join("pieces.written", "").alias("formatted"),
        F.transform("pieces", lambda p: p.dropFields("written")).alias("turns"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What a conversation's windows say: counts and digests of its turns and of the text under the loss.

    Roles and texts are taken from ``formatted``, by the marks around them; ``turns`` only
    says where each text lies and which are repeated or under the loss.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line break, text, line break of each
    turn), ``loss_chars`` and ``loss_sha256`` (over the targets joined), and ``formatted_chars``.
    """
    sizes = F.when(F.col("n") == 0, F.length("formatted")).otherwise(0)
    part = lambda start, length: F.substr("formatted", (start + 1).cast("int"), length.cast("int"))
    before = F.get("turns", F.col("n") - 1)
    begin = F.coalesce(before["start"] + before["length"] + len(CLOSING), F.lit(0))
    new = (
        windows.select("conv_id", "formatted", "turns", F.posexplode("turns").alias("n", "of"))
        .withColumn("chars", sizes)
        .withColumn("role", unescaped(F.regexp_extract(part(begin, F.col("of.start") - begin), r"(?s)\A<s>\[(.*)\]\n\z", 1)))
        .withColumn("text", unescaped(part(F.col("of.start"), F.col("of.length"))))
    )
    turn = F.struct("of.place", "role", "text", "of.target")
    held = new.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.when(~F.col("of.repeated"), turn))).alias("turns"), F.sum("chars").alias("formatted_chars")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    return held.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
