"""Chat formatting: typed content parts flattened into one training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of the template: before a role, after it, and after a turn.
HEAD, SAYS, END = "### ", ": ", "</turn>\n"

#: For each attachment type: tokens it always takes, tokens for each started
#: unit, and the unit that ``size`` is divided by (pixels, milliseconds, pages).
EXPANSION = {"image": (85, 170, 512 * 512), "audio": (0, 25, 1000), "document": (0, 800, 1)}

PART = "struct<type:string,text:string,ref:string,size:long>"


def escape(text: Column, *more: str) -> Column:
    """Break every control string with a backslash, so that none is left.

    Backslashes are doubled first, which makes ``unescape`` exact."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (HEAD, "</turn>", "<|", *more):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def _by_type(part: Column, text: Column, other) -> Column:
    """One branch per part type; unknown types are read as text."""
    out = None
    for kind, costs in EXPANSION.items():
        out = (F if out is None else out).when(part["type"] == kind, other(kind, costs))
    return out.otherwise(text)


def format_chats(messages: DataFrame, by: str = "conv_id", order: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation from messages whose content is an array of parts
    (type, text, ref, size).

    Each part is visited in order: text is escaped, an attachment becomes the
    placeholder ``<|type|>``.  Returns ``formatted``; ``n_turns``;
    ``loss_spans``, the (start, length) in characters of the texts to learn,
    marks excluded; ``attachments`` (turn, type, ref, tokens) in the order of
    their placeholders; and ``expanded_tokens``, their sum.

    Null roles, texts and parts count as empty, null sizes as one unit.
    Messages of one turn number are ordered by role and text, and repeated
    rows are kept.  Other columns are ignored."""
    parts = F.filter(F.coalesce(parts_col, F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    words = F.transform(parts, lambda p: _by_type(p, escape(F.coalesce(p["text"], F.lit(""))), lambda kind, _: F.lit(f"<|{kind}|>")))

    def tokens(part: Column) -> Column:
        units = lambda unit: F.greatest(F.ceil(F.coalesce(part["size"], F.lit(1)) / unit), F.lit(1))
        return _by_type(part, F.lit(0).cast("long"), lambda _, c: F.lit(c[0]) + F.lit(c[1]) * units(c[2]))

    files = F.transform(F.filter(parts, lambda p: p["type"].isin(*EXPANSION)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), tokens(p).cast("long").alias("tokens")))
    role = F.coalesce(role_col, F.lit(""))
    rows = messages.select(by, F.col(order).alias("turn"), role.alias("role"), F.array_join(words, "").alias("said"), files.alias("files"))
    rows = rows.withColumn("head", F.concat(F.lit(HEAD), escape(F.col("role"), SAYS), F.lit(SAYS)))
    size = F.length("head") + F.length("said") + len(END)
    before = Window.partitionBy(by).orderBy("turn", "role", "said").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("at", F.sum(size).over(before) - size).withColumn("no", F.row_number().over(before))
    turn = F.struct("no", F.concat("head", "said", F.lit(END)).alias("text"), (F.col("at") + F.length("head")).alias("start"),
                    F.length("said").cast("long").alias("length"), F.col("role").isin(*learn).alias("learn"), "turn", "files")
    chats = rows.groupBy(by).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(t["files"], lambda f: F.struct(
        t["turn"].alias("turn"), f["type"].alias("type"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))))
    return chats.select(
        by, F.array_join(F.col("turns.text"), "").alias("formatted"), F.size("turns").cast("long").alias("n_turns"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        attachments.alias("attachments")) \
        .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn of a formatted conversation, unescaped."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(F.substr(turn, F.lit(len(HEAD) + 1)), SAYS, 1)
        text = F.substr(turn, F.length(role) + len(HEAD) + len(SAYS) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what reading them back gives."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("size"))
    chats = format_chats(conversations.withColumn("parts", F.array(part)))
    chats = chats.withColumn("turns", read_turns(F.col("formatted"))) \
        .withColumn("learned", read_learned(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
