"""Chat transcripts as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens place each turn in a span; a window is one span's turns
behind the conversation's system turn and a limited stretch of what came before.
Assistant texts are the targets; those repeated as history are masked, so each is
learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048    # tokens of a window
HISTORY = 512    # of these, tokens repeated from earlier spans
TURN_TOKENS = 4  # added to each turn for its markers
BLOCK = 256      # turns summed up together before the prefix sum

BEGIN, END = "<|turn|>", "<|end|>"
# Control strings of this and other templates.  In texts each is written as ESCAPE and its place here.
ESCAPE = "␛"
CONTROLS = [ESCAPE, "<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

TOKENS = r"[^\W_]+|[^\w\s]|_"


def escape(text: Column) -> Column:
    for n, control in enumerate(CONTROLS):
        text = F.replace(text, F.lit(control), F.lit(f"{ESCAPE}{n}"))
    return text


def unescape(text: Column) -> Column:
    for n, control in reversed(list(enumerate(CONTROLS))):
        text = F.replace(text, F.lit(f"{ESCAPE}{n}"), F.lit(control))
    return text


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their first token's place in the conversation (``at``), the place after the last (``until``) and the tokens of its system turn."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", F.regexp_count("text", F.lit(TOKENS)) + TURN_TOKENS).withColumn("block", F.expr(f"turn div {BLOCK}"))
    opening = F.min(F.struct("turn", "role", F.when(F.col("role") == "system", F.col("text")).alias("text"), "tokens"))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("block_tokens"), opening.alias("opening"))
    before = F.sum("block_tokens").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("block_tokens")
    opening = F.first("opening").over(Window.partitionBy("conv_id").orderBy("block"))
    system = F.when(opening["role"] == "system", opening["tokens"]).otherwise(0)
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), before.alias("before"), system.alias("system"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("until", F.sum("tokens").over(within))
    placed = turns.join(blocks, turns["conv_id"].eqNullSafe(blocks["c"]) & turns["block"].eqNullSafe(blocks["b"]))
    return placed.select("conv_id", "role", "text", (F.col("before") + F.col("until") - F.col("tokens")).alias("at"), (F.col("before") + F.col("until")).alias("until"), "system")


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of conversations, from a table of their turns (conv_id, turn, role, text).

    Returns conv_id, window (rising within the conversation), formatted (the text),
    repeated (how many leading turns are repeated context) and loss (start and length, in
    code points of ``formatted``, of each target).  Every turn is new in exactly one
    window, in the order of turn, role and text.  No window exceeds the budget, except that
    a turn longer than it has a window of its own and stays whole.  The system turn is
    repeated where it fits beside the new turns, and history gets what both leave free.  Null roles and texts count as empty, rows with a
    null conv_id are one conversation, and a repeated row is a turn of its own.
    """
    # New turns leave room for the system turn and history; a very long system turn leaves them a quarter of the budget.
    placed = _placed(turns).withColumn("room", F.expr(f"greatest({budget - history} - system, {budget // 4})"))
    # A turn that reaches over the end of a span stands alone, so that no span holds more than ``room``.
    first, last = F.expr("at div room"), F.expr("(until - 1) div room")
    placed = placed.withColumn("window", 2 * first + F.when(first == last, 0).otherwise(1))
    new = placed.select("conv_id", "window", F.lit(2).alias("part"), "at", "role", "text")
    spans = placed.groupBy("conv_id", "window").agg(
        F.min("at").alias("begin"), (budget - F.max("until") + F.min("at")).alias("free"), F.max("system").alias("s"), F.max("room").alias("r")).where("begin > 0")
    spans = spans.select(F.col("conv_id").alias("c"), F.col("window").alias("w"), "begin", "r", F.expr("s <= free").alias("fits"),
                         F.expr(f"greatest(0, least({history}, free - if(s <= free, s, 0)))").alias("back"))
    system = placed.where("at = 0 and role = 'system'")
    again = system.join(spans.where("fits"), system["conv_id"].eqNullSafe(spans["c"])).select("conv_id", F.col("w").alias("window"), F.lit(0).alias("part"), "at", "role", "text")
    # History ends where the span begins: it lies in the same stretch of tokens or those just before.
    near = spans.where("back > 0").withColumn("stretch", F.explode(F.expr("sequence(greatest(begin - back, 0) div r, begin div r)")))
    earlier = placed.where(~((F.col("at") == 0) & (F.col("role") == "system"))).withColumn("stretch", first)
    recent = earlier.join(near, earlier["conv_id"].eqNullSafe(near["c"]) & (earlier["stretch"] == near["stretch"])).where(
        "until <= begin and at >= begin - back").select("conv_id", F.col("w").alias("window"), F.lit(1).alias("part"), "at", "role", "text")
    windows = new.union(again).union(recent).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("part", "at", "role", "text"))).alias("turns"))

    def head(turn: Column) -> Column:
        return F.concat(F.lit(BEGIN), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(f"{ESCAPE}n")), F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("body"), ((t["part"] == 2) & (t["role"] == "assistant")).alias("target")))
    windows = windows.select("conv_id", "window", pieces.alias("pieces"), F.size(F.filter("turns", lambda t: t["part"] < 2)).alias("repeated"))
    walk = (
        "aggregate(pieces, named_struct('at', 1, 'loss', cast(array() as array<struct<start: int, length: int>>)), (s, p) -> named_struct("
        f"'at', s.at + length(p.head) + length(p.body) + {len(END) + 1}, "
        "'loss', if(p.target, array_append(s.loss, named_struct('start', s.at + length(p.head), 'length', length(p.body))), s.loss)))")
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "")
    return windows.select("conv_id", "window", text.alias("formatted"), "repeated", F.expr(walk)["loss"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """What the windows say: for each, its new turns (role, text) and the texts under its loss mask."""
    parts = F.filter(F.split("formatted", r"<\|turn\|>"), lambda part, n: n > F.col("repeated"))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(f"{ESCAPE}n"), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    targets = F.transform("loss", lambda x: unescape(F.substr("formatted", x["start"], x["length"])))
    return windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"), targets.alias("targets"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each
    turn), loss_chars and loss_sha256 (of all text under the loss mask), formatted_chars.
    """
    windows = chat_windows(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_windows(windows.withColumn("conv_id", F.struct("conv_id", F.length("formatted").alias("chars"))))
    parts = read.groupBy(F.col("conv_id.conv_id").alias("conv_id")).agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"), F.sum("conv_id.chars").cast("long").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", said.alias("said"), F.array_join("targets", "").alias("learned")))).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return parts.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
