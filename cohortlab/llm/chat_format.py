"""Chat transcripts as training text, rebuilt from an event log.

Chat clients log events, not final messages: a message is opened, text is streamed
to it in deltas, it may be edited or regenerated. Each conversation's events are
sorted and folded into its final messages, which are then rendered as

    <turn>role
    text
    </turn>

A `<turn>` or `</turn>` inside a text gets a backslash in front (as does one that
already has backslashes), so every transcript can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What events do: open a message, append to it, replace its text, start it anew.
KINDS = ("message", "delta", "edit", "regenerate")
_CLOSE = "\n</turn>\n"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of an event log.

    Events have conv_id, seq, kind, target, role and text. `target` numbers the
    message that a delta, edit or regeneration changes (from 0, in opening order);
    null means the latest that still exists. A regeneration empties its message and
    discards all that were opened after it until then, so its message is the latest again.
    A discarded message never comes back, also if later events name it. Events with the same seq apply in the order of
    role and text; repeated rows are separate events. Null texts and roles are empty.
    Unknown kinds, and changes to messages not yet opened, are ignored.
    """
    told = Window.partitionBy("conv_id").orderBy("seq", "role", "text")
    so_far = told.rowsBetween(Window.unboundedPreceding, 0)
    changes = (events.where(F.col("kind").isin(*KINDS))
               .select("conv_id", "seq", "kind", "target", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("event", F.row_number().over(told))
               .withColumn("newest", F.sum((F.col("kind") == "message").cast("long")).over(so_far) - 1)
               .withColumn("latest", F.last(F.when(F.col("kind") == "message", F.col("newest")).when(
                   (F.col("kind") == "regenerate") & F.col("target").between(F.lit(0), F.col("newest")),
                   F.col("target")), ignorenulls=True).over(so_far))
               .withColumn("message", F.when(F.col("kind") == "message", F.col("newest"))
                           .otherwise(F.coalesce("target", "latest")))
               .where("message between 0 and newest"))
    anew = F.max(F.when(F.col("kind") != "delta", F.col("event")))
    texts = F.array_sort(F.collect_list(F.struct("event", "text")))
    folded = (changes.groupBy("conv_id", "message")
              .agg(F.min_by("role", "event").alias("role"), F.min("event").alias("opened"),
                   F.max(F.when(F.col("kind") == "regenerate", F.col("event"))).alias("regenerated"),
                   anew.alias("anew"), texts.alias("texts"))
              .withColumn("text", F.array_join(F.transform(
                  F.filter("texts", lambda t: t["event"] >= F.col("anew")), lambda t: t["text"]), "")))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (folded.withColumn("cut", F.max("regenerated").over(earlier))
            .where("cut is null or cut < opened").select("conv_id", "message", "role", "text"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)(\\*+</?turn>)", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn>)", "$1")


#: Characters that would end a role, with their codes; the last one is decoded last.
_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def _recode(role: Column, codes: list[tuple[str, str]]) -> Column:
    for plain, code in codes:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row (conv_id, segments) for each conversation.

    The segments' texts joined are the transcript; `trained` marks the segments that
    count for the training loss: the texts of `trained_role`.
    """
    opening = F.concat(F.lit("<turn>"), _recode(F.col("role"), list(_ROLE_CODES)), F.lit("\n"))
    segments = F.array(
        F.struct(opening.alias("text"), F.lit(False).alias("trained")),
        F.struct(_escape(F.col("text")).alias("text"), (F.col("role") == trained_role).alias("trained")),
        F.struct(F.lit(_CLOSE).alias("text"), F.lit(False).alias("trained")))
    ordered = F.array_sort(F.collect_list(F.struct("message", segments.alias("segments"))))
    return (messages.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments")))


def transcript(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_texts(segments: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: _unescape(s["text"]))


def read_turns(formatted: Column) -> Column:
    """Roles and texts, read back from a transcript."""
    turns = F.filter(F.split(formatted, _CLOSE), lambda turn: turn != "")
    decode = [(code, plain) for plain, code in reversed(_ROLE_CODES)]
    return F.transform(turns, lambda turn: F.struct(
        _recode(F.substring_index(F.substr(turn, F.lit(7)), "\n", 1), decode).alias("role"),
        _unescape(F.substr(turn, F.instr(turn, "\n") + 1)).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Transcripts of finished conversations, given as rows of conv_id, turn, role and text."""
    events = rows.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                         F.lit(None).cast("long").alias("target"), "role", "text")
    return render(fold_events(events))


def transcript_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what can be read back from the transcripts."""
    read = (format_conversations(rows)
            .select("conv_id", transcript(F.col("segments")).alias("formatted"),
                    F.array_join(trained_texts(F.col("segments")), "").alias("trained"))
            .withColumn("turns", read_turns(F.col("formatted"))))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2(F.col("trained"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
