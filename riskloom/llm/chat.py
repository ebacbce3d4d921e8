"""Format conversations as training text with a loss mask, and parse them back.

Batch assembly is vectorised across turns: segment offsets are computed from the lengths of all
headers, contents and footers, and their bytes are scattered into a single preallocated Arrow
buffer that backs the result column without a further copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from riskloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    ragged_ranges,
    slices_by_size,
    string_bytes,
)
from riskloom.llm.corpus import as_long, text_or_empty
from riskloom.operators.lookup import LookupTable
from riskloom.operators.ordering import with_rank

ESCAPE = "\\"
TURNS_PER_PART = 1024

_ASSEMBLY_BYTES = 2**22
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
    "loss_sha256 string, formatted_chars bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit each role's turns.

    An unlisted role's name is written between the first two strings of ``other_role``. Text is
    escaped by doubling backslashes and inserting one after each control string's first character.
    This prevents turn injection and is reversed by removing each escaping backslash.
    """

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.control_strings
        first_chars = {c[:1] for c in controls}
        tail_chars = set("".join(c[1:] for c in controls))
        if (
            any(len(control) < 2 or ESCAPE in control for control in controls)
            or first_chars & tail_chars
            or any(
                control.startswith(prefix)
                for control, prefix in permutations(controls, 2)
            )
            or len({self.other_role[0], *(role[1] for role in self.roles)})
            <= len(self.roles)
        ):
            raise ValueError(
                "Control strings must not be able to overlap or be mistaken"
            )

    @property
    def control_strings(self) -> list[str]:
        """The template's distinct control strings, sorted."""
        return sorted({*self.other_role, *(c for role in self.roles for c in role[1:])})

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in each text."""
        texts = pc.replace_substring(texts, ESCAPE, ESCAPE * 2)
        for control in self.control_strings:
            texts = pc.replace_substring(
                texts, control, control[0] + ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` for a single text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def frames(self, roles: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the turn header and footer for each role."""
        names, headers, footers = map(pa.array, zip(*self.roles))
        role_indices = pc.index_in(roles, names)
        prefix, suffix, fallback_footer = self.other_role
        fallback_headers = pc.binary_join_element_wise(
            prefix, self.escape(roles), suffix, ""
        )
        return (
            pc.coalesce(headers.take(role_indices), fallback_headers),
            footers.take(role_indices).fill_null(fallback_footer),
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn in the formatted text."""
        role_by_header = {header: role for role, header, _ in self.roles}
        _, *tokens = re.split(
            f"({'|'.join(map(re.escape, self.control_strings))})", formatted
        )
        token_pairs = batched(tokens, 2)
        for control, text in token_pairs:
            if control == self.other_role[0]:
                yield self.unescape(text), self.unescape(next(token_pairs)[1])
            elif control in role_by_header:
                yield role_by_header[control], self.unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, formatted, loss_spans``.

    Loss spans are ``[start, end)`` code point ranges covering the text of ``learned_roles`` turns.
    Conversations are split into parts of ``turns_per_part`` rows, regardless of turn numbers, to
    spread very long ones across tasks. Parts are numbered from 0 and concatenate to the full text.

    A null role or text is treated as empty. Rows tied on ``turn``, including duplicates, are all
    kept and ordered by role and text; null turn numbers sort last. Rows with a null ``conv_id`` are
    dropped. Empty input produces an empty result.
    """
    single_part_df, multipart_df = _format_single_and_multipart(
        turns, template, turns_per_part
    )
    return single_part_df.unionByName(multipart_df)


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the conversations and summarise each using only its formatted text and loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Only multipart conversations
    are shuffled again, so that their parts can be hashed incrementally in order.
    """
    single_part_df, multipart_df = _format_single_and_multipart(
        turns, template, turns_per_part
    )
    sorted_parts_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    summarise = partial(_summarise_batches, template=template)
    return single_part_df.unionByName(sorted_parts_df).mapInArrow(
        summarise, _SUMMARY_SCHEMA
    )


def _format_single_and_multipart(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return formatted single-part and multipart conversations as separate DataFrames."""
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    sortable_turn = struct(
        isnull("turn").alias("unnumbered"),
        as_long("turn", "number"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turns = turns.select(as_long("conv_id", "conv_id"), sortable_turn.alias("turn"))
    turns = turns.filter("conv_id IS NOT NULL")
    counts_df = turns.groupBy("conv_id").count()
    long_ids = LookupTable(
        counts_df.filter(col("count") > turns_per_part).select("conv_id"), ["conv_id"]
    )

    short_df = long_ids.join(turns, "left_anti").withColumn(
        "part", lit(0).cast("bigint")
    )
    # A unique tiebreaker lets duplicate rows be ranked across multiple tasks.
    long_df = long_ids.join(turns, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    long_df = with_rank(long_df, ["conv_id"], struct("turn", "copy"), "rank")
    long_df = long_df.withColumn("part", expr(f"rank div {turns_per_part}"))
    return _format_parts(short_df, template), _format_parts(long_df, template)


def _format_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    parts = turns.groupBy("conv_id", "part").agg(
        expr("sort_array(collect_list(turn)) AS turns")
    )
    return parts.mapInArrow(
        partial(_format_batches, template=template), _FORMATTED_SCHEMA
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_bytes = pc.binary_length(batch["turns"].flatten().field("text")).to_numpy()
        turn_offsets = lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
        for row_slice in slices_by_size(
            np.diff(lengths_to_offsets(text_bytes)[turn_offsets]), _ASSEMBLY_BYTES
        ):
            yield _format_batch(batch[row_slice], template)


def _format_batch(batch: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    turns = batch["turns"].flatten()
    n_turns = batch["turns"].value_lengths().to_numpy()
    roles = turns.field("role").cast(pa.string())
    turn_offsets = lengths_to_offsets(n_turns)
    headers, footers = template.frames(roles)
    segments = (headers, template.escape(turns.field("text")), footers)

    char_offsets = _interleaved_offsets(
        [pc.utf8_length(array).to_numpy() for array in segments]
    )
    part_starts = char_offsets[3 * turn_offsets][segment_ids(n_turns)]
    learned_roles = pa.array(template.learned_roles, pa.string())
    loss_mask = pc.is_in(roles, learned_roles).to_numpy(zero_copy_only=False)
    bounds = [
        (char_offsets[boundary::3] - part_starts)[loss_mask] for boundary in (1, 2)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "formatted": _assemble_segments(segments, turn_offsets),
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(loss_mask)[turn_offsets], spans
            ),
        }
    )


def _interleaved_offsets(lengths: Sequence[np.ndarray]) -> np.ndarray:
    """Return segment offsets after interleaving the length arrays element by element."""
    return lengths_to_offsets(np.column_stack(lengths).ravel())


def _assemble_segments(
    segments: Sequence[pa.Array], turn_offsets: np.ndarray
) -> pa.Array:
    """Scatter the turn segments into a single output buffer, one segment type at a time."""
    sources, source_offsets = zip(*map(string_bytes, segments))
    lengths = [np.diff(offsets) for offsets in source_offsets]
    offsets = _interleaved_offsets(lengths)
    buffer = pa.allocate_buffer(int(offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for i, source in enumerate(sources):
        target[ragged_ranges(offsets[i : -1 : len(segments)], lengths[i])] = source
    buffers = [None, pa.py_buffer(offsets[len(segments) * turn_offsets]), buffer]
    return pa.Array.from_buffers(
        pa.large_string(), len(turn_offsets) - 1, buffers
    ).cast(pa.string())


def _summarise_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    summaries = (
        {"conv_id": conv_id, **_summarise_conversation(conv_parts, template)}
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(list(rows)) for rows in batched(summaries, 10_000)
    )


def _summarise_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_digest.update(text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
