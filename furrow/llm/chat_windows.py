"""Chat transcripts as training windows of a limited number of tokens.

Every conversation is cut into spans of whole turns with prefix sums of the
turns' tokens.  A window is the system turn, some turns of the span before
as history, and the span itself.  Assistant texts are under the loss mask in
the window where they are new, and nowhere else.

Control strings inside a text or role are escaped with one more backslash
between ``<`` and ``|``, which :func:`read_windows` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN_MARKS = 4  # tokens that the template adds to a turn


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    flat = F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")),
                     F.lit("\n"), F.lit("\\n"))
    return escape(flat)


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")),
                     F.lit("\\s"), F.lit("\\"))


def count_tokens(text: Column) -> Column:
    """Estimated tokens: up to six letters, three digits or one other
    character each."""
    return F.regexp_count(
        text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]")).cast("long")


def format_windows(turns: DataFrame, budget: int = 2048,
                   history: int = 256) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training windows.

    Returns ``conv_id, window, text, n_tokens, n_context, loss,
    over_budget``: ``n_context`` turns at the start are repeated from earlier
    windows, and ``loss`` holds the [start, end) code points to learn from.

    A window exceeds ``budget`` (and says so) only if it holds a single turn
    that doesn't fit beside the system turn.  Null texts and roles are empty.
    Turns with equal numbers are ordered by role and text; null numbers come
    first, and rows with a null conv_id are one conversation.  Repeated rows
    are repeated turns.  Other columns are ignored.
    """
    conv = Window.partitionBy("conv_id")
    order = conv.orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", count_tokens(F.col("text")) + _TURN_MARKS)
    rows = rows.withColumn("pos", F.row_number().over(order))
    rows = rows.withColumn("system",
                           (F.col("pos") == 1) & (F.col("role") == "system"))
    new = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    rows = (rows
            .withColumn("end", F.sum(new).over(upto))
            .withColumn("begin", F.col("end") - new)
            .withColumn("fixed", F.max(F.when(
                F.col("system"), F.col("tokens")).otherwise(0)).over(conv))
            # Turns that begin in one stretch of `step` tokens and are no
            # longer than it never hold more than two stretches.
            .withColumn("step", F.greatest(
                F.lit(1), (F.lit(budget - history) - F.col("fixed")) / 2)
                .cast("long"))
            .withColumn("large", ~F.col("system")
                        & (F.col("tokens") > F.col("step")))
            .withColumn("stretch", F.expr("begin div step")))

    def before(c: str) -> Column:
        return F.lag(c).over(order)
    cut = ~F.col("system") & (
        (F.col("pos") == 1) | before("system") | F.col("large")
        | before("large") | (F.col("stretch") != before("stretch")))
    rows = rows.withColumn("span", F.greatest(
        F.lit(1), F.sum(cut.cast("int")).over(upto)).cast("int"))
    rows = (rows
            .withColumn("last", F.max("span").over(conv))
            .withColumn("span_end", F.max("end").over(
                Window.partitionBy("conv_id", "span"))))
    own = F.struct(F.col("span").alias("window"), F.lit(False).alias("again"))
    once_more = F.struct((F.col("span") + 1).alias("window"),
                         F.lit(True).alias("again"))
    recalled = (F.col("span") < F.col("last")) & (
        F.col("span_end") - F.col("begin") <= history)
    places = (F.when(F.col("system"), F.transform(
        F.sequence(F.lit(1), F.col("last")),
        lambda w: F.struct(w.alias("window"), (w > 1).alias("again"))))
        .when(recalled, F.array(own, once_more)).otherwise(F.array(own)))
    rows = rows.withColumn("place", F.explode(places)).select(
        "conv_id", "pos", "role", "tokens", "place.window", "place.again",
        F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
        .alias("head"), escape(F.col("text")).alias("body"))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))
    in_window = Window.partitionBy("conv_id", "window").orderBy("pos") \
        .rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("at", F.sum(F.length("piece")).over(in_window)
                           - F.length("piece") + F.length("head"))
    learned = (F.col("role") == "assistant") & ~F.col("again")
    return (rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("pos", "piece"))).alias("turns"),
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("again").cast("int")).alias("n_context"),
        F.array_sort(F.collect_list(F.when(learned, F.struct(
            F.col("at").alias("start"),
            (F.col("at") + F.length("body")).alias("end"))))).alias("loss"))
        .select("conv_id", "window",
                F.array_join("turns.piece", "").alias("text"), "n_tokens",
                "n_context", "loss",
                (F.col("n_tokens") > budget).alias("over_budget")))


def read_windows(windows: DataFrame) -> DataFrame:
    """One row per window with its new turns and the text under the loss mask
    as they were before formatting: ``turns`` (array of role and text) and
    ``learned`` (array of texts)."""
    parts = F.split("text", r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        body = F.substr(part, line + 1,
                        F.length(part) - line - len(END))
        return F.struct(
            _unescape_role(F.substr(part, F.lit(1), line - 1)).alias("role"),
            unescape(body).alias("text"))
    fresh = F.slice(parts, F.col("n_context") + 2, F.size(parts))
    return windows.select(
        "conv_id", "window",
        F.transform(fresh, turn).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substr(
            F.col("text"), (s["start"] + 1).cast("int"),
            (s["end"] - s["start"]).cast("int")))).alias("learned"),
        F.length("text").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and, read back from the windows, return what each
    holds: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_windows``."""
    read = read_windows(format_windows(turns)).select(
        "conv_id", "window", F.size("turns").alias("n"), "formatted_chars",
        F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join("learned", "").alias("learned"))
    whole = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "said", "learned")))
        .alias("w"), F.sum("n").alias("n_turns"),
        F.sum("formatted_chars").alias("formatted_chars"))
    loss = F.array_join("w.learned", "")
    return whole.select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
        F.size("w").cast("long").alias("n_windows"))
