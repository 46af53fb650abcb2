"""Format conversations for supervised training and verify the output with a round-trip parse."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise, starmap
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from tablewarden.llm.runtime import map_tuples

# Limit on the characters a task buffers while checking whether it has a complete conversation.
MAX_BUFFERED_CHARS = 1 << 20

_LAST_TURN = 2**63 - 1
_SEGMENT_SCHEMA = "conv_id long, segment long, role string, text string, loss boolean, fault string, is_last boolean"
_DIGEST_FIELD = (
    "digest struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string,"
    " formatted_chars: long, fault: string>"
)
_SEGMENT_OR_DIGEST_SCHEMA = f"conv_id long, segment long, text string, loss boolean, fault string, is_last boolean, {_DIGEST_FIELD}"


class _SegmentOrDigest(NamedTuple):
    """A row containing either a single segment or the ``digest`` of an entire conversation."""

    conv_id: int | None
    segment: int | None = None
    text: str | None = None
    loss: bool | None = None
    fault: str | None = None
    is_last: bool | None = None
    digest: dict | None = None


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    stretch_turns: int = 4096,
) -> DataFrame:
    """Format and validate conversations (``conv_id``, ``turn``, ``role``, ``text``) with the template's state machine.

    Returns ``conv_id``, a zero-based ``segment``, ``role``, ``text``, ``loss``, ``fault`` and ``is_last``, which
    marks the final segment. Concatenating ``text`` in ``segment`` order gives the formatted conversation.
    No rows are dropped: a turn with an invalid transition gets a ``fault`` and leaves the state unchanged.
    A last turn that does not reach a final state also gets a ``fault``.

    Turns are sorted and streamed in chunks (the ``stretch`` column) of ``stretch_turns`` turn numbers, which
    separate tasks can process. For multi-chunk conversations, a first pass over the roles computes each chunk's
    end state for every possible start state. Chaining these mappings gives each chunk's initial state.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turns
    sort last, ties are broken by role and text, and duplicate rows are kept. Text is never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    role, text = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN))
    chunk_id = F.call_function("div", turn, F.lit(stretch_turns)).alias("stretch")
    turns_df = turns_df.select(
        F.col("conv_id").cast("long"), chunk_id, turn.alias("turn"), role, text
    )
    # Initial-state rows have a null turn, so they sort first within their chunk.
    combined_df = turns_df.unionByName(
        _entries(turns_df, template), allowMissingColumns=True
    ).repartition("conv_id", "stretch")
    return map_tuples(
        combined_df.sortWithinPartitions(*turns_df.columns),
        partial(_run_state_machine, template=template),
        _SEGMENT_SCHEMA,
    )


def filter_valid_segments(segments_df: DataFrame) -> DataFrame:
    """Return the segments of conversations that have no ``fault``."""
    invalid_ids_df = (
        segments_df.where(F.col("fault").isNotNull())
        .select(F.col("conv_id").alias("faulty"))
        .distinct()
    )
    return segments_df.join(
        invalid_ids_df, F.col("conv_id").eqNullSafe(F.col("faulty")), "left_anti"
    )


def compute_round_trip_digests(
    segments_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse each formatted conversation and compute a digest for verifying that formatting was lossless.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over each turn's role and text (both newline-terminated),
    ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the loss, ``formatted_chars``
    and the first ``fault``. Roles and turn boundaries are derived only from the markers in the text.

    The input may be partitioned arbitrarily. A conversation whose segments are still contiguous and in order is
    hashed map-side, and only its digest is shuffled. Partial digests cannot be merged, so each
    remaining conversation is sorted and streamed through a single task in constant memory.
    """
    partial_df = segments_df.select(
        "conv_id", "segment", "text", "loss", "fault", "is_last"
    )
    partial_df = map_tuples(
        partial_df,
        partial(_digest_complete_conversations, template=template),
        _SEGMENT_OR_DIGEST_SCHEMA,
    )
    partial_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    digests_df = map_tuples(
        partial_df,
        partial(_digest_remaining_conversations, template=template),
        f"conv_id long, {_DIGEST_FIELD}",
    )
    return digests_df.select("conv_id", "digest.*")


def _entries(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the initial state, prior turn count and last-chunk flag for each chunk of a multi-chunk conversation."""
    spans_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        (F.min("stretch") < F.max("stretch")).alias("long")
    )
    roles_df = turns_df.drop("text").join(
        spans_df.where("long"),
        F.col("conv_id").eqNullSafe(F.col("long_id")),
        "left_semi",
    )

    def summarize_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, chunk_id), group in groupby(rows, itemgetter(0, 1)):
            end_states, n_turns = {state: state for state in template.transitions}, 0
            for n_turns, (*_, role) in enumerate(group, 1):
                end_states = {
                    start: template.after(state, role) or state
                    for start, state in end_states.items()
                }
            yield conv_id, chunk_id, n_turns, end_states

    def resolve_initial_states(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            state, turn_offset = template.start, 0
            for (_, chunk_id, n_turns, end_states), next_row in pairwise(
                chain(group, [None])
            ):
                yield conv_id, chunk_id, state, turn_offset, next_row is None
                state = dict(end_states).get(state, state)
                turn_offset = turn_offset + n_turns

    roles_df = roles_df.repartition("conv_id", "stretch").sortWithinPartitions(
        *roles_df.columns
    )
    summaries_df = map_tuples(
        roles_df,
        summarize_chunks,
        "conv_id long, stretch long, size long, outcomes map<string, string>",
    )
    summaries_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch"
    )
    return map_tuples(
        summaries_df,
        resolve_initial_states,
        "conv_id long, stretch long, state string, before long, is_last boolean",
    )


def _run_state_machine(
    rows: Iterator[tuple], template: ChatTemplate
) -> Iterator[tuple]:
    for (conv_id, _), group in groupby(rows, itemgetter(0, 1)):
        state = template.start
        turn_offset = 0
        is_last_chunk = True
        for (_, _, turn, role, text, *chunk_metadata), next_row in pairwise(
            chain(group, [None])
        ):
            if turn is None:
                state, turn_offset, is_last_chunk = chunk_metadata
                continue
            if turn_offset == 0:
                yield conv_id, 0, None, template.prefix, False, None, False
            next_state = template.after(state, role)
            fault = None if next_state else f"role not allowed in state {state}"
            state = next_state or state
            is_last_turn = is_last_chunk and next_row is None
            if next_state and is_last_turn and state not in template.final:
                fault = f"ends in state {state}"
            segments = template.segments(role, text)
            for position, (segment_text, loss) in enumerate(segments, 1):
                yield conv_id, turn_offset * len(
                    segments
                ) + position, role, segment_text, loss, fault, is_last_turn and position == len(
                    segments
                )
            turn_offset += 1


def _digest_complete_conversations(
    rows: Iterator[tuple], template: ChatTemplate
) -> Iterator[_SegmentOrDigest]:
    """Replace each complete, ordered conversation that fits the buffer with its digest. Pass other segments through."""
    for conv_id, records in groupby(
        starmap(_SegmentOrDigest, rows), attrgetter("conv_id")
    ):
        buffer, buffered_chars = [], 0
        for expected_segment, record in enumerate(records):
            buffer.append(record)
            buffered_chars += len(record.text)
            if (
                record.segment != expected_segment
                or buffered_chars > MAX_BUFFERED_CHARS
            ):
                break
        else:
            if buffer[-1].is_last:
                buffer = [
                    _SegmentOrDigest(conv_id, digest=_compute_digest(buffer, template))
                ]
        yield from chain(buffer, records)


def _digest_remaining_conversations(
    rows: Iterator[tuple], template: ChatTemplate
) -> Iterator[tuple]:
    for conv_id, records in groupby(
        starmap(_SegmentOrDigest, rows), attrgetter("conv_id")
    ):
        first = next(records)
        yield conv_id, first.digest or _compute_digest(
            chain([first], records), template
        )


def _compute_digest(
    segments: Iterable[_SegmentOrDigest], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer, first_fault = "", None
    for segment in segments:
        formatted_chars += len(segment.text)
        first_fault = first_fault or segment.fault
        if segment.loss:
            loss_text = template.unescape(segment.text)
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
        buffer, parsed_chars = buffer + segment.text, 0
        for role, text, parsed_chars in template.parse(buffer):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        buffer = buffer[parsed_chars:]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "fault": first_fault,
    }
