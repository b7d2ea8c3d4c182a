"""Format chat turns as training transcripts with a loss mask, and parse them back.

Consecutive turns with the same role share a block::

    <turn><role>user</role>first message<next/>second message</turn>

Every marker starts with ``<``. ``&`` and ``<`` are XML-escaped in roles and texts, so content
cannot be mistaken for a marker and the turns can be recovered exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.llm.documents import materialize_and_clean_shuffles, left_join_stored
from crewload.llm.expressions import let, positions, prefix_scan, span, substrings
from crewload.operators.skew import BlockedWindow

OPEN = "<turn><role>"
END_ROLE = "</role>"
NEXT = "<next/>"
CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_PART_KEYS = ("conv_id", "part")


def _escape(text: Column) -> Column:
    for char, entity in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for char, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _blocks(turns: Column) -> Column:
    """Group sorted turns into ``(role, texts)`` blocks, one per run of the same role."""

    def is_run_end(i: Column) -> Column:
        return ~F.get(turns, i - 1)["role"].eqNullSafe(F.get(turns, i)["role"])

    def build_blocks(ends: Column) -> Column:
        def build_block(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            texts = F.slice(turns, start + 1, end - start)["text"]
            return F.struct(
                F.get(turns, start)["role"].alias("role"), texts.alias("texts")
            )

        return F.transform(ends, build_block)

    return let(F.filter(positions(F.size(turns)), is_run_end), build_blocks)


def _format_header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), _escape(role), F.lit(END_ROLE))


def _build_block_segments(block: Column, trained_role: str) -> Column:
    """Return a block's markers and messages, in order, as ``(text, trained)`` segments."""

    def build_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def format_message(text: Column, i: Column) -> Column:
        marker = F.when(i + 1 < F.size(block["texts"]), NEXT).otherwise(CLOSE)
        return F.array(
            build_segment(_escape(text), block["role"] == trained_role),
            build_segment(marker),
        )

    header = build_segment(_format_header(block["role"]))
    return F.concat(
        F.array(header), F.flatten(F.transform(block["texts"], format_message))
    )


def _format_standalone_parts(
    turns: DataFrame, trained_role: str, turns_per_part: int
) -> DataFrame:
    """Format each part as a standalone conversation and record its first and last role."""
    role, text = (
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in ("role", "text")
    )
    segments = F.col("pieces")
    ends = prefix_scan(F.transform(segments, lambda segment: F.length(segment["text"])))

    def to_loss_span(segment: Column, end: Column) -> Column:
        return F.when(segment["trained"], span(end - F.length(segment["text"]), end))

    block_segments = F.transform(
        _blocks(F.col("turns")),
        lambda block: _build_block_segments(block, trained_role),
    )
    return (
        turns.select("conv_id", "turn", role, text)
        .groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("pieces", F.flatten(block_segments))
        .select(
            "conv_id",
            "part",
            F.concat_ws("", segments["text"]).alias("transcript"),
            F.array_compact(F.zip_with(segments, ends, to_loss_span)).alias(
                "loss_spans"
            ),
            F.element_at("turns", 1)["role"].alias("first_role"),
            F.element_at("turns", -1)["role"].alias("last_role"),
        )
    )


def _find_part_boundaries(parts: DataFrame) -> DataFrame:
    """Flag blocks that cross part boundaries, for each part of a multi-part conversation.

    ``continues`` means the part's first block continues from the previous part, and ``goes_on``
    means its last block extends into the next.
    """
    is_null_part = F.isnull("part")
    window = BlockedWindow(
        ["conv_id"], F.struct(is_null_part, F.shiftright("part", 10)), ["part"]
    )
    boundary = F.struct(is_null_part, "part", "last_role")
    return (
        window.max_before(
            parts.select(*_PART_KEYS, "first_role", "last_role"), boundary, "before"
        )
        .filter("before IS NOT NULL")
        .withColumn("merged", F.expr("first_role = before.last_role"))
        .selectExpr(
            "conv_id",
            "stack(2, part, merged, false, before.part, false, merged) AS (part, head, tail)",
        )
        .groupBy(*_PART_KEYS)
        .agg(F.max("head").alias("continues"), F.max("tail").alias("goes_on"))
    )


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1000
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, transcript, loss_spans, whole``.

    ``loss_spans`` are the code point spans of the ``trained_role`` messages, excluding markers.
    Part n holds the turns numbered from n * ``turns_per_part``, so a very long conversation is
    spread across tasks; ``whole`` marks single-part conversations. Concatenating a conversation's
    parts in order gives the same transcript for any ``turns_per_part``. ``turns`` is scanned once.

    Null roles and texts are treated as empty, and texts are never truncated. Ties on turn number
    are broken by role and then text, and duplicate rows are kept. Turns with a null number come
    last, in a null part. Rows with a null ``conv_id`` form one conversation. Extra columns are
    ignored, and empty input produces empty output.
    """
    parts = materialize_and_clean_shuffles(
        _format_standalone_parts(turns, trained_role, turns_per_part), "chat-parts"
    )
    offset = F.when(
        F.col("continues"), F.length(_format_header(F.col("first_role")))
    ).otherwise(0)
    body = F.substring(
        "transcript", offset + 1, F.length("transcript") - offset - len(CLOSE)
    )
    spans = F.transform(
        "loss_spans", lambda s: span(s["start"] - offset, s["end"] - offset)
    )
    return left_join_stored(
        parts,
        materialize_and_clean_shuffles(_find_part_boundaries(parts), "chat-seams"),
        _PART_KEYS,
    ).select(
        *_PART_KEYS,
        F.concat(body, F.when(F.col("goes_on"), NEXT).otherwise(CLOSE)).alias(
            "transcript"
        ),
        spans.alias("loss_spans"),
        F.isnull("continues").alias("whole"),
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into its original ``(role, text)`` turns, splitting merged blocks."""

    def parse_block(header_and_body: Column) -> Column:
        role = _unescape(F.substr(header_and_body[0], F.lit(len(OPEN) + 1))).alias(
            "role"
        )
        texts = F.split(header_and_body[1], NEXT)
        return F.transform(
            texts, lambda text: F.struct(role, _unescape(text).alias("text"))
        )

    blocks = F.array_remove(F.split(transcript, CLOSE), "")
    return F.flatten(
        F.transform(blocks, lambda block: let(F.split(block, END_ROLE), parse_block))
    )


def extract_trained_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by ``loss_spans``."""
    return _unescape(F.concat_ws("", substrings(transcript, loss_spans)))


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from :func:`format_chats` output alone.

    ``turns_sha256`` covers role, newline, text, newline for each turn, and ``loss_sha256`` covers
    the text in the loss spans. Partial digests cannot be combined, so each multi-part conversation
    is aggregated into one row; single-part conversations are not shuffled again.
    """
    parts = formatted.withColumn(
        "loss", extract_trained_text(F.col("transcript"), F.col("loss_spans"))
    )

    def concat_parts(col_name: str) -> Column:
        sortable_part = F.struct(F.isnull("part"), "part", col_name)
        return F.concat_ws(
            "", F.sort_array(F.collect_list(sortable_part))[col_name]
        ).alias(col_name)

    merged = (
        parts.filter("NOT whole")
        .groupBy("conv_id")
        .agg(*map(concat_parts, ("transcript", "loss")))
    )
    chats = parts.filter("whole").select(*merged.columns).union(merged)
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return chats.withColumn("turns", parse_turns(F.col("transcript"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("transcript").cast("long").alias("formatted_chars"),
    )
