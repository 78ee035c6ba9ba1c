"""Chat transcripts rebuilt from event logs and rendered for training.

A conversation arrives as events in sequence order: a ``message`` sets a
message's text, a ``delta`` appends streamed text, an ``edit`` replaces the
text, and a ``regenerate`` throws an answer away so that later deltas start it
anew. Events fold into final messages, and the messages are rendered with turn
markers and a loss mask over the assistant's texts. Everything is DataFrame
functions.

Template: ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n`` per message. Inside roles and
texts a backslash is doubled and ``<|`` becomes ``<\\|``, so control strings
in a text can't end its turn, and the original can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Make a text safe to stand between turn markers."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))




def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from events (conv_id, seq, message_id, kind, role, text).

    Per message, the text is what the last ``message``, ``edit`` or
    ``regenerate`` event set and all deltas after it, joined in order of
    ``seq``; a message stands where its first event stood. Null texts are
    empty; a null role is taken from the message's other events, else empty.
    Events equal in ``seq`` are ordered by kind and text. Other columns are
    left out. Returns conv_id, turn, message_id, role, text.
    """
    text = F.coalesce("text", F.lit(""))
    event = F.struct("seq", "kind", text.alias("text"), F.col("kind").isin(*RESETS).alias("resets"))
    ordered = (events.groupBy("conv_id", "message_id")
               .agg(F.array_sort(F.collect_list(event)).alias("e"),
                    F.min_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
                    F.min("seq").alias("turn")))
    last_reset = F.aggregate(F.sequence(F.lit(1), F.size("e")), F.lit(1),
                             lambda at, i: F.when(F.element_at("e", i)["resets"], i).otherwise(at))
    kept = F.slice("e", last_reset, F.size("e"))
    return ordered.select("conv_id", "turn", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                          F.array_join(F.transform(kept, lambda x: x["text"]), "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: the formatted text and its loss mask.

    ``messages`` has conv_id, turn, role and text; messages are ordered by
    turn (null first), then role and text, and repeated rows are kept. Returns
    conv_id, ``formatted`` and ``loss_spans``, the start and length in
    characters of each text of ``trained_role`` inside ``formatted``.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), head.alias("head"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    size = lambda x: F.char_length(x["head"]) + F.char_length(x["text"]) + len(END)
    spans = F.aggregate(
        "t", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + size(x)).alias("at"),
            F.when(x["role"] == trained_role, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.char_length(x["head"])).alias("start"),
                F.char_length(x["text"]).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    formatted = F.array_join(F.transform("t", lambda x: F.concat(x["head"], x["text"], F.lit(END))), "")
    return turns.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of what a parser finds in the formatted text alone.

    Returns conv_id, the number of turns, the SHA-256 of role and text of each
    turn (a line feed after each), the length and SHA-256 of everything under
    the loss mask, unescaped, and the length of the formatted text.
    """
    # The text before the first start marker is empty; markers occur nowhere else.
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.size(F.split("formatted", r"<\|im_start\|>")))
    # The role ends at the first line feed that no backslash precedes.
    role = lambda part: F.regexp_extract(part, r"^((?:[^\\\n]|\\[\s\S])*+)\n", 1)

    def original(part: Column) -> Column:
        body = F.substr(part, F.char_length(role(part)) + 2)
        body = F.left(body, F.char_length(body) - len(END))
        return F.concat(unescape(role(part)), F.lit("\n"), unescape(body), F.lit("\n"))

    masked = F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    return (rendered.withColumns({"__turns": F.array_join(F.transform(parts, original), ""), "__loss": masked})
            .select("conv_id", F.size(parts).cast("bigint").alias("n_turns"),
                    F.sha2(F.col("__turns").cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("__loss").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("__loss").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars")))


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``; line feeds may be escaped too."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of a turn table (conv_id, turn, role, text), taken
    as one complete message per row, formatted and read back."""
    row = F.monotonically_increasing_id()
    events = turns.select("conv_id", F.col("turn").alias("seq"), row.alias("message_id"),
                          F.lit("message").alias("kind"), "role", "text")
    return read_back(render(fold_events(events)))
