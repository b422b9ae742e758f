"""Render conversations of typed content parts as training text, and parse that text back into turns.

    <s>[SYS]Be brief.[/SYS][INST]What is this?<|image_1|>[/INST][REPLY]A heron.</s>

Any other role is rendered as ``[ROLE]name[/ROLE]content[END]``. Control tokens in the content are escaped with a
backslash after their first character, so text cannot inject a turn or an attachment. Uses only Spark SQL built-ins.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from viatico.llm.corpus import text_or_empty

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_NAME_OPENS = "[ROLE]"
_NAME_CLOSES = "[/ROLE]"
_OTHER_CLOSES = "[END]"

_OPENING_MARKERS = [_NAME_OPENS, *(opening for opening, _ in ROLE_MARKERS.values())]
_CONTROL_TOKENS = [
    BOS_TOKEN,
    _NAME_CLOSES,
    _OTHER_CLOSES,
    *_OPENING_MARKERS,
    *(closing for _, closing in ROLE_MARKERS.values()),
]
_CONTROL_PATTERN = "|".join(map(re.escape, _CONTROL_TOKENS))
_ROLE_NAME_PATTERN = rf"(?s)\A{re.escape(_NAME_OPENS)}(.*?){re.escape(_NAME_CLOSES)}"
_PLACEHOLDER_PATTERN = r"<\|[a-z]+_\d+\|>"


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    fields = {"type": lit(kind), **fields}
    return struct(
        *(
            fields.get(name, lit(None)).cast(type_).alias(name)
            for name, type_ in PART_FIELDS.items()
        )
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape control tokens, sequences that already look escaped, and partial tokens the next part could complete."""
    return regexp_replace(
        text, rf"(?=[<\[])(?={_CONTROL_PATTERN}|<\||.\\|.[/A-Za-z]{{0,6}}\z).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"([<\[])\\", "$1")


def _make_fragment(
    kind: str, n_tokens: Column, text: Column | None = None, uri: Column | None = None
) -> Column:
    text, uri = (
        lit(None).cast("string") if value is None else value for value in (text, uri)
    )
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        uri.alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each type of content part to text or an attachment, and counts the tokens it expands to.

    Set the fields or override a method to match a model's encoders. A missing or non-positive size counts as
    one unit. Text token counts are estimated from the byte length.
    """

    bytes_per_text_token: int = 4
    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. A null type is treated as text, and an unknown type as a one-token ``file``."""
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(_make_fragment("file", lit(1), uri=part["uri"]))
        )

    def visit_text(self, part: Column) -> Column:
        text = escape_control_tokens(coalesce(part["text"], lit("")))
        return _make_fragment(
            "text", ceil(octet_length(text) / self.bytes_per_text_token), text
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _make_fragment("image", patches_x * patches_y, uri=part["uri"])

    def visit_audio(self, part: Column) -> Column:
        return _make_fragment(
            "audio",
            _ceil_units(part["seconds"] * self.audio_tokens_per_second),
            uri=part["uri"],
        )

    def visit_document(self, part: Column) -> Column:
        return _make_fragment(
            "document",
            _ceil_units(part["pages"]) * self.tokens_per_page,
            uri=part["uri"],
        )


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(amount).try_cast("int"), lit(1)).cast("long")


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``content_part``) as training text.

    Returns one row per ``conv_id`` and ``segment`` (the turn number floor-divided by ``turns_per_segment``), which
    spreads very long conversations across tasks to limit skew. Each row has the ``text``, the ``loss_spans`` of
    the assistant's text parts, the ``attachments`` in placeholder order, and the total ``expanded_tokens``.
    Offsets are zero-based, end-exclusive and measured in code points.

    Null roles, parts and texts are treated as empty. Rows with a null ``conv_id`` form one conversation, and rows
    with a null ``turn`` form a conversation's last segment, whose ``segment`` is null. Rows with duplicate turn
    numbers are all kept, ordered by role and content. Other columns are ignored. Empty input gives empty output.
    """
    keys = ["conv_id", "segment"]
    ranked_df = turns.select(
        *("conv_id", "turn", "parts", text_or_empty("role").alias("role")),
        floor(col("turn") / turns_per_segment).alias("segment"),
    ).withColumn(
        "rank",
        row_number().over(Window.partitionBy(keys).orderBy("turn", "role", "parts")),
    )
    fragments_df = ranked_df.select(
        "*", posexplode(_render_turn_fragments(visitor)).alias("place", "piece")
    )
    fragments_df = fragments_df.select(
        *keys, "turn", "role", "rank", "place", "piece.*"
    )

    running_window = (
        Window.partitionBy(keys)
        .orderBy("rank", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_attachment = col("text").isNull()
    placeholder = concat(lit("<|"), "kind", lit("_"), "number", lit("|>"))
    with_offsets_df = (
        fragments_df.withColumn(
            "number", when(is_attachment, count_if(is_attachment).over(running_window))
        )
        .withColumn("text", coalesce("text", placeholder))
        .withColumn("end", len(BOS_TOKEN) + F.sum(length("text")).over(running_window))
        .withColumn("start", col("end") - length("text"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    has_text = col("text") != ""
    is_assistant_text = (
        has_text & (col("kind") == "text") & (col("role") == "assistant")
    )
    attachment_fields = "number", "kind", "uri", "turn", "start", "end", "n_tokens"
    return with_offsets_df.groupBy(keys).agg(
        concat_ws(
            "", lit(BOS_TOKEN), collect_sorted(has_text, "start", "text")["text"]
        ).alias("text"),
        collect_sorted(is_assistant_text, "start", "end").alias("loss_spans"),
        collect_sorted(col("number").isNotNull(), *attachment_fields).alias(
            "attachments"
        ),
        (1 + F.sum("n_tokens")).alias("expanded_tokens"),
    )


def _render_turn_fragments(visitor: PartVisitor) -> Column:
    role = col("role")
    opening, closing = concat(
        lit(_NAME_OPENS), escape_control_tokens(role), lit(_NAME_CLOSES)
    ), lit(_OTHER_CLOSES)
    for name, markers in ROLE_MARKERS.items():
        opening, closing = (
            when(role == name, marker).otherwise(default)
            for marker, default in zip(markers, (opening, closing))
        )
    content = transform(coalesce("parts", array()), lambda part: visitor.visit(part))
    return concat(
        array(_make_fragment("marker", lit(1), opening)),
        content,
        array(_make_fragment("marker", lit(1), closing)),
    )


def parse_turns(text: Column) -> Column:
    """Parse a rendered segment into the original ``role`` and ``text`` of each turn, dropping attachments."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(regexp_extract(turn, _ROLE_NAME_PATTERN, 1))
        for name, (opening, _) in ROLE_MARKERS.items():
            role = when(turn.startswith(opening), name).otherwise(role)
        content = regexp_replace(
            turn,
            rf"(?=[<\[])(?:{_ROLE_NAME_PATTERN}|{_CONTROL_PATTERN}|{_PLACEHOLDER_PATTERN})",
            "",
        )
        return struct(role.alias("role"), unescape(content).alias("text"))

    chunks = split(text, rf"(?=\[)(?={'|'.join(map(re.escape, _OPENING_MARKERS))})")
    return transform(F.filter(chunks, lambda _, i: i > 0), parse_turn)


def masked_text(text: Column, spans: Column) -> Column:
    """Return the text covered by a rendered segment's loss mask, unescaped and concatenated without a separator."""
    span_texts = transform(
        spans, lambda span: text.substr(span["start"] + 1, span["end"] - span["start"])
    )
    return concat_ws("", transform(span_texts, unescape))


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the content parsed from the rendered segments.

    They match those of the source rows if rendering was lossless: ``turns_sha256`` covers each turn's role and
    text, each followed by a newline, and ``loss_sha256`` covers the text under the loss mask. Computing a digest
    requires collecting the whole conversation into one row.
    """
    segment = struct(
        col("segment").isNull(),
        "segment",
        parse_turns(col("text")).alias("turns"),
        masked_text(col("text"), col("loss_spans")).alias("loss"),
    )
    conversations_df = formatted_df.groupBy("conv_id").agg(
        sort_array(collect_list(segment)).alias("segments"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum(size("attachments")).alias("n_attachments"),
        F.sum("expanded_tokens").alias("expanded_tokens"),
    )
    turns = flatten("segments.turns")
    loss_text = concat_ws("", "segments.loss")
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations_df.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        *("formatted_chars", "n_attachments", "expanded_tokens"),
    )
