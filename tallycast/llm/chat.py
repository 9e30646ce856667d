"""Build training examples from multi-speaker conversations, one from each speaker's perspective.

Only DataFrame expressions are used, and the texts are shuffled once unless their conversation has to be split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    expr,
    floor,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tallycast.errors import require_columns
from tallycast.functions.columns import column_named
from tallycast.llm.documents import to_valid_text
from tallycast.operators.grouping import broadcast_if_small, join_null_safe
from tallycast.operators.ordering import with_rank
from tallycast.workspace import materialize

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "speaker", "content")


@dataclass(frozen=True)
class ChatTemplate:
    """The begin and end markers of a message, the system speaker's name, and the fallback name for a null speaker."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that one as the assistant and the others as named users.

    ``turns`` has a ``conv_id``, an integer ``turn``, a speaker column and a ``text``. Each output row has

    - ``conv_id``, the zero-based ``part`` number, and the participant as ``perspective``;
    - ``messages``, each with its ``role``, ``name`` and ``content``, and a ``mask`` flagging the assistant messages;
    - the rendered ``text`` and its ``loss_spans``, which cover each assistant message's content and end marker, as
      zero-based, end-exclusive code point ranges;
    - the ``offset``, in code points, of this ``text`` within the perspective's full conversation.

    Conversations with more than ``part_turns`` turns are split into parts of that size, so no task holds one in
    full. Every part is rendered for every participant of the conversation, or once with a null perspective if it has
    none. Parts are contiguous and do not overlap: concatenating a perspective's parts in order and adding ``offset``
    to their spans reproduces the unsplit rendering exactly. System turns are system messages in every perspective.

    Null text is treated as empty, and long texts are not truncated. A marker inside a text or name is escaped by
    inserting a space. A null speaker is rendered as a user but is not a participant. Null turn numbers sort last, and
    rows with a null ``conv_id`` form one conversation. Ties are ordered by speaker and text, and rows are
    deduplicated. Other columns are ignored, and empty input produces no rows.
    """
    require_columns(
        turns, ["conv_id", "turn", speaker_column, "text"], "table of turns"
    )
    turn = col("turn").cast("long")
    turns = turns.select(
        "conv_id",
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        column_named(speaker_column).cast("string").alias("speaker"),
        _neutralize_markers(to_valid_text(), template).alias("content"),
    )
    oversized_ids = turns.groupBy("conv_id").count().filter(col("count") > part_turns)
    oversized_ids = broadcast_if_small(
        materialize(oversized_ids.select(col("conv_id").alias("overlong_id")))
    )
    if oversized_ids.isEmpty():
        views = _build_unsplit_views(turns, template)
    else:
        short_df, long_df = (
            turns.join(oversized_ids, expr("conv_id <=> overlong_id"), how)
            for how in ("anti", "semi")
        )
        views = _build_unsplit_views(short_df, template).unionByName(
            _build_split_views(long_df, template, part_turns)
        )
    views = views.withColumn(
        "messages",
        transform("turns", lambda turn_struct: _build_message(turn_struct, template)),
    )
    views = views.withColumn(
        "blocks",
        transform("messages", lambda message: _render_message(message, template)),
    )
    views = views.withColumn(
        "mask", transform("messages.role", lambda role: role == "assistant")
    )
    return views.select(
        "conv_id",
        "part",
        "perspective",
        "messages",
        "mask",
        array_join("blocks", "").alias("text"),
        _loss_spans(template).alias("loss_spans"),
        "offset",
    )


def _build_unsplit_views(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per conversation and ``perspective``, with all sorted ``turns`` in a single part."""
    conversations = turns.groupBy("conv_id").agg(_collect_sorted_turns())
    participants = F.filter(
        array_distinct("turns.speaker"),
        lambda speaker: speaker != template.system_speaker,
    )
    views = conversations.withColumn("perspective", explode_outer(participants))
    return views.withColumns(dict.fromkeys(["part", "offset"], lit(0).cast("long")))


def _build_split_views(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Return one row per conversation, ``part`` and ``perspective``, with its sorted ``turns`` and ``offset``."""
    ranked = with_rank(turns.distinct(), _TURN_SORT_COLUMNS, "rank", within=["conv_id"])
    turns_with_part = ranked.withColumn("part", floor((col("rank") - 1) / part_turns))
    parts = turns_with_part.groupBy("conv_id", "part").agg(_collect_sorted_turns())
    return join_null_safe(
        parts, materialize(_offsets(turns_with_part, template)), ["conv_id", "part"]
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _offsets(turns_with_part: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the total rendered length of the preceding parts for each conversation, ``part`` and ``perspective``."""
    length = F.length(
        _render_message(
            _build_message(struct("speaker", "content"), template), template
        )
    )
    turn_lengths = turns_with_part.withColumn(
        "perspective", lit(None).cast("string")
    ).withColumn("heard", length)
    turn_lengths = turn_lengths.withColumn("perspective", col("speaker")).withColumn(
        "change", length - col("heard")
    )
    speaker_totals = turn_lengths.groupBy("conv_id", "part", "perspective").agg(
        F.sum("heard").alias("heard"), F.sum("change").alias("length")
    )
    speaker_totals = materialize(speaker_totals)
    length_deltas = speaker_totals.filter(
        col("perspective") != template.system_speaker
    ).drop("heard")
    participants = length_deltas.select(
        col("conv_id").alias("spoke_in"), "perspective"
    ).distinct()

    # Part length = base length with no assistant ("heard") + the header length delta on the perspective's own turns.
    base_lengths = speaker_totals.groupBy("conv_id", "part").agg(
        F.sum("heard").alias("length")
    )
    base_lengths = base_lengths.join(
        participants, expr("conv_id <=> spoke_in"), "left"
    ).drop("spoke_in")
    lengths = base_lengths.unionByName(length_deltas).groupBy(
        "conv_id", "part", "perspective"
    )
    running_total = F.sum("length").over(
        Window.partitionBy("conv_id", "perspective").orderBy("part")
    )
    return (
        lengths.agg(F.sum("length").alias("length"))
        .withColumn("offset", running_total - col("length"))
        .drop("length")
    )


def _neutralize_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in template.begin, template.end:
        text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    speaker = turn["speaker"]
    role = when(speaker == template.system_speaker, "system").when(
        speaker == col("perspective"), "assistant"
    )
    name = when(role.isNull(), coalesce(speaker, lit(template.unknown_speaker)))
    return struct(
        role.otherwise("user").alias("role"),
        name.alias("name"),
        turn["content"].alias("content"),
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    name = concat(
        lit("name="),
        _neutralize_markers(translate(message["name"], "\r\n", "  "), template),
    )
    header = concat_ws(" ", message["role"], name)
    return concat(
        lit(template.begin),
        header,
        lit("\n"),
        message["content"],
        lit(f"{template.end}\n"),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    """Compute the span of each rendered assistant message, from the start of its content through its end marker."""
    header_length = len(f"{template.begin}assistant\n")

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def merge_block(acc: Column, block: Column) -> Column:
        position, spans = acc["position"], acc["spans"]
        span = struct(
            (position + header_length).alias("start"),
            (position + block["size"] - 1).alias("end"),
        )
        return make_state(
            position + block["size"],
            when(block["own"], array_append(spans, span)).otherwise(spans),
        )

    blocks = zip_with(
        "blocks",
        "mask",
        lambda block, is_assistant: struct(
            F.length(block).alias("size"), is_assistant.alias("own")
        ),
    )
    initial_state = make_state(
        lit(0).cast("long"), array().cast("array<struct<start: long, end: long>>")
    )
    return aggregate(blocks, initial_state, merge_block)["spans"]
