"""Chat formatting: turns with typed content parts become one training string with a loss mask.

Every turn is written as ``<|turn|>role<|says|>content<|end|>``. A visitor walks over a turn's parts in
order: text is written with its control strings escaped, and an image, audio or document part leaves
a placeholder and is recorded as an attachment with the number of tokens the placeholder expands to.
Everything is DataFrame functions, so rows stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

# Tokens that one unit of an attachment expands to: pixels of an image (28 x 28 patches), seconds of
# audio, pages of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 12.5, "document": 1024.0}

# What may open a control string, here and in other common templates: "<|", "<s>", "</s>", "[INST]",
# "[/INST]". Escaping puts one more backslash behind the bracket, so that unescaping can take it away.
_OPENS = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings inside a text; ``unescape`` gives the same text back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _OPENS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _OPENS, "$1$2")


def _is_file(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _visit(part: Column) -> Column:
    """What one part leaves in the text; a part of no known file kind counts as text."""
    return F.when(_is_file(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]), part["kind"])
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(part["units"], F.lit(0.0)) * rate)).cast("long")
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def text_parts(rows: DataFrame) -> DataFrame:
    """Turn rows of (conv_id, turn, role, text) into rows with one text part each."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text").cast("string").alias("text"),
                    F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_chats(rows: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    ``parts`` is an array of struct(kind, text, ref, units). Returns conv_id, n_turns, formatted, mask,
    attachments (kind, ref, tokens; in the order of their placeholders) and attachment_tokens. ``mask``
    holds one (skip, take) pair per turn: from the end of the last pair, skip so many characters, then
    learn so many; turns of roles outside ``learned`` take none.

    Turns are ordered by number; equal numbers by role and content, null numbers first; repeated rows
    are repeated turns. A null role, text or part list counts as empty; rows with a null conv_id form
    one conversation. Other columns are ignored. An empty table gives an empty table."""
    parts = F.coalesce("parts", F.array().cast(rows.schema["parts"].dataType))
    turn = F.struct(
        "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("body"),
        F.coalesce(F.col("role").isin(*learned), F.lit(False)).alias("learn"),
        F.transform(F.filter(parts, _is_file), _attachment).alias("files"))
    chats = rows.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def pair(t: Column, i: Column) -> Column:
        head = F.length(t["role"]) + len(TURN) + len(SAYS) + F.when(i > 0, len(END)).otherwise(0)
        body = F.length(t["body"])
        # A turn that isn't learned is skipped whole: its text belongs to the next pair's skip.
        return F.struct(head.alias("skip"), F.when(t["learn"], body).otherwise(0).alias("take"),
                        F.when(t["learn"], 0).otherwise(body).alias("pass"))

    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(SAYS), t["body"], F.lit(END)))
    files = F.flatten(F.transform("turns", lambda t: t["files"]))
    pairs = F.transform("turns", pair)
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(written, "").alias("formatted"),
        pairs.alias("pairs"), files.alias("attachments")).select(
        "conv_id", "n_turns", "formatted",
        F.transform("pairs", lambda p, i: F.struct(
            (p["skip"] + F.when(i > 0, F.get("pairs", i - 1)["pass"]).otherwise(0)).alias("skip"), p["take"].alias("take"))).alias("mask"),
        "attachments", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as array<struct<role, text>>, unescaped; placeholders stay as they are."""
    turns = F.split(F.left(formatted, F.length(formatted) - len(END)), r"<\|end\|>")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, SAYS, 1), F.lit(len(TURN) + 1))).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text")))


def read_learned(formatted: Column, mask: Column) -> Column:
    """The texts under the loss mask, in order, unescaped (array<string>)."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,take:int>>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["skip"]
        span = F.struct(start.alias("start"), pair["take"].alias("take"))
        return F.struct((start + pair["take"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(mask, none, step, lambda done: done["spans"])
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["take"])))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Read formatted chats back and digest them: what was said, and what is learned.

    turns_sha256 covers role, line feed, text, line feed of every turn; loss_sha256 the texts under the
    mask with nothing between; loss_chars and formatted_chars count code points."""
    read = chats.select("conv_id", "n_turns", "formatted", "attachments", "attachment_tokens",
                        read_turns(F.col("formatted")).alias("said"),
                        F.array_join(read_learned(F.col("formatted"), F.col("mask")), "").alias("learned"))
    lines = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"), "attachment_tokens")
