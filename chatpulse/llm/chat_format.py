"""Render conversations as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as `<turn>role<sep>text</turn>`. Within roles and texts, backslashes are
doubled and markers are escaped with a backslash (`<\\/turn>`), so content cannot be mistaken for a
turn boundary and unescaping is lossless.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from chatpulse.functions.epoch import floor_to, floor_div
from chatpulse.llm.arrays import (
    CHUNK_BYTES,
    build_list_array,
    get_list_offsets,
    lengths_to_offsets,
    slice_by_cost,
    get_string_buffers,
    iter_text_slices,
)
from chatpulse.llm.columns import join_lookup, null_to_empty
from chatpulse.sources.workspace import materialize_lookup_table

MAX_TURNS_PER_ROW = 512

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn's role and text, such as `<|im_start|>`."""

    turn_start: str = "<turn>"
    role_end: str = "<sep>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if len(set(markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", m) for m in markers
        ):
            raise ValueError("markers must be three different tags of the form <name>")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in `text`."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in astuple(self):
            text = replace(text, lit(marker), lit(f"<\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Apply a chat template to `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Returns `conv_id`, `part`, `is_whole`, `text` and `loss_spans`. Each loss span holds the
    zero-based `[start, end)` code point offsets of the text of a turn with a role in `loss_roles`.
    A conversation with up to `max_turns` turns produces one row. Longer conversations are split
    into parts of at most `max_turns` turns, which are rendered in parallel and sortable by `part`.

    Null roles and texts are treated as empty strings. Turns are ordered by turn number, nulls last,
    with ties broken by role and text. Duplicate rows are kept, and all rows with a null `conv_id`
    form a single conversation.
    """
    if max_turns < 1:
        raise ValueError("a row must hold at least one turn")
    markers = astuple(template)

    @arrow_udf(_RENDERED_SCHEMA)
    def render(conversations: pa.Array) -> pa.Array:
        return _render_batch(conversations, markers)

    def escape_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        text = template.escape(turn["text"])
        return struct(role, text, turn["role"].isin(*loss_roles))

    rendered_df = _group_turns_into_parts(turns_df, max_turns).withColumn(
        "out", render(transform("turns", escape_turn))
    )
    return rendered_df.select(
        "conv_id", "part", "is_whole", "out.text", "out.loss_spans"
    )


def _group_turns_into_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Collect a sorted `turns` array for each `conv_id` and `part`."""
    df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        col("turn").cast("bigint"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    oversized_df = turns_df.groupBy("conv_id").count().filter(col("count") > max_turns)
    is_whole = isnull("count")
    turn_range = struct("unnumbered", floor_to("turn", max_turns).alias("from_turn"))
    df = join_lookup(
        df, materialize_lookup_table(oversized_df), {"conv_id": "conv_id"}
    ).withColumns({"is_whole": is_whole, "block": when(~is_whole, turn_range)})

    # Only duplicate turn numbers can push a block past max_turns; split the overflow by `piece`.
    sort_cols = ("unnumbered", "turn", "role", "text")
    row_num = row_number().over(
        Window.partitionBy("conv_id", "is_whole", "block").orderBy(*sort_cols)
    )
    return (
        df.withColumn("piece", floor_div(row_num - 1, max_turns))
        .groupBy("conv_id", "is_whole", "block", "piece")
        .agg(sort_array(collect_list(struct(*sort_cols))).alias("turns"))
        .withColumn("part", struct("block", "piece"))
    )


def _render_batch(
    conversations: pa.Array, markers: tuple[str, str, str]
) -> pa.StructArray:
    """Write the five segments of every turn in a batch to one buffer and compute the loss spans."""
    roles, texts, has_loss = conversations.flatten().flatten()
    turn_start, role_end, turn_end = (
        pa.repeat(marker, len(roles)) for marker in markers
    )
    segments = (turn_start, roles, role_end, texts, turn_end)
    turn_offsets = get_list_offsets(conversations)

    def compute_offsets(length_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_fn(s).to_numpy() for s in segments]).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    data = pa.allocate_buffer(int(byte_offsets[-1]))
    for i, segment in enumerate(segments):
        _scatter(
            segment, byte_offsets[i : -1 : len(segments)], np.frombuffer(data, np.uint8)
        )
    row_offsets = pa.py_buffer(byte_offsets[turn_offsets * len(segments)])
    rendered = pa.LargeStringArray.from_buffers(len(conversations), row_offsets, data)

    char_offsets = compute_offsets(pc.utf8_length)
    row_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * len(segments)], np.diff(turn_offsets)
    )
    *_, text_starts, text_ends = (
        char_offsets[:-1].reshape(-1, len(segments)).T - row_starts
    )
    mask = has_loss.to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [text_starts[mask], text_ends[mask]], ["start", "end"]
    )
    loss_spans = build_list_array(lengths_to_offsets(mask)[turn_offsets], spans)
    return pa.StructArray.from_arrays([rendered, loss_spans], ["text", "loss_spans"])


def _scatter(strings: pa.Array, dest_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy the bytes of each string to its destination offset in `output`."""
    src_offsets, data = get_string_buffers(strings)
    lengths = np.diff(src_offsets)
    for chunk in slice_by_cost(lengths, CHUNK_BYTES):
        start = src_offsets[chunk.start]
        end = src_offsets[chunk.stop]
        shifts = np.repeat(dest_offsets[chunk] - src_offsets[chunk], lengths[chunk])
        output[np.arange(start, end) + shifts] = data[start:end]


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted text, adding unescaped `turns` (`role`, `text`) and `loss_text` columns."""
    turn_start, role_end, turn_end = (rf"\Q{marker}\E" for marker in astuple(template))

    def parse_turn(body: Column) -> Column:
        role, text = (template.unescape(split(body, role_end)[i]) for i in (0, 1))
        return struct(role.alias("role"), text.alias("text"))

    def extract_span_text(span: Column) -> Column:
        return substr("text", span["start"] + 1, span["end"] - span["start"])

    bodies = regexp_extract_all("text", lit(f"(?s){turn_start}(.*?){turn_end}"), 1)
    loss_text = template.unescape(
        array_join(transform("loss_spans", extract_span_text), "")
    )
    return formatted_df.withColumns(
        {"turns": transform(bodies, parse_turn), "loss_text": loss_text}
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums and counts per parsed conversation to verify an export against its source.

    `turns_sha256` hashes the newline-terminated role and text of each of the `n_turns` turns.
    `loss_sha256` hashes the `loss_chars` code points selected by the loss mask. SHA-256 is
    sequential, so all parts of a long conversation are streamed through a single task in constant
    memory.
    """
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parts_df = parse_conversations(formatted_df, template).select(
        col("conv_id").cast("bigint"),
        "part",
        "is_whole",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        "loss_text",
        length("text").alias("formatted_chars"),
    )
    split_df = parts_df.filter(~col("is_whole")).repartition("conv_id")
    ordered_df = parts_df.filter("is_whole").union(
        split_df.sortWithinPartitions("conv_id", "part")
    )
    return ordered_df.drop("part").mapInArrow(_digest_batches, _DIGEST_SCHEMA)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for chunk in iter_text_slices(batch["transcript"])
        for part in batch[chunk].to_pylist()
    )
    digests = (
        _digest(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for digest_rows in batched(digests, _DIGESTS_PER_BATCH):
        batch = pa.RecordBatch.from_pylist(list(digest_rows))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
