"""Build training text by replaying chat event logs.

An event has ``conv_id``, ``turn``, ``message_id`` (which distinguishes messages within a turn), ``seq``, ``kind``,
``role`` and ``text``. Events are applied to their message in ``seq`` order:

- ``message`` and ``edit`` set the text;
- ``regenerate`` discards the current response and restarts it, usually with empty text;
- ``delta`` appends a streamed chunk;
- ``delete`` removes the message until a later event sets it again.

Conversations are partitioned into parts with a fixed number of turns, so a very long one is spread across many tasks.
Event replay and rendering share a single shuffle.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backglance.llm.tasks import (
    blocks,
    map_partitions,
    rows_to_columns,
    valid_utf8_text,
)
from backglance.operators.numbering import add_row_numbers
from backglance.operators.skew import find_skewed_groups

TURNS_PER_PART = 256

_EVENT_TYPES = ("message", "edit", "regenerate", "delta", "delete")
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening + role + separator + text + closing``.

    Roles and texts are escaped by inserting a backslash after the first character of each control string, including
    the ``reserved`` ones, and after every backslash. This is reversible and prevents text from injecting a fake turn.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        is_valid = all(
            len(control) > 1
            and "\\" not in control
            and not first_chars & set(control[1:])
            for control in self._controls
        )
        if not is_valid or sum(
            a.startswith(b) for a in self._controls for b in self._controls
        ) > len(self._controls):
            raise ValueError(
                "control strings need two characters or more, no backslash, and may not overlap"
            )

    def escaped(self, text: Column) -> Column:
        first_char_pattern = "|".join(
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self._controls
        )
        return F.regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescaped(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def turns(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse a rendered conversation into its original ``(role, text)`` pairs."""
        for turn in rendered.split(self.closing)[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.separator)
            yield self.unescaped(role), self.unescaped(text)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row.

    Rows with the same turn, including duplicates, become separate messages ordered by role and text. Turns in skewed
    conversations are renumbered so that parts stay small even if all rows have the same turn number.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    messages = filled.withColumn("message_id", F.monotonically_increasing_id())
    skew_split = find_skewed_groups(turns, ["conv_id"])
    if skew_split:
        ordered = skew_split.heavy(messages).orderBy(
            "conv_id", F.asc_nulls_last("turn"), "role", "text", "message_id"
        )
        messages = skew_split.light(messages).unionByName(
            add_row_numbers(ordered.drop("turn"), "turn")
        )
    return messages.withColumns({"seq": F.lit(0), "kind": F.lit("message")})


def resolve_messages(events: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log to get the final state of each message.

    Returns ``conv_id``, ``part``, ``turn``, ``message_id``, ``first_seq``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated; null and unknown kinds are ignored. Null ``seq`` sorts first,
    and ties are broken by kind, in ``_EVENT_TYPES`` order, then by text. Each message takes its latest non-null role.
    Null texts and roles become empty strings, and null IDs and turns are treated as ordinary key values.
    """
    kind_order = F.array_position(F.lit(list(_EVENT_TYPES)), F.col("kind")).alias(
        "step"
    )
    part = F.floor(F.col("turn") / part_turns).alias("part")
    valid_events = events.filter(F.col("kind").isin(*_EVENT_TYPES))
    projected = valid_events.select(
        "conv_id",
        part,
        "turn",
        "message_id",
        "seq",
        "kind",
        kind_order,
        "role",
        valid_utf8_text(),
    )
    deduplicated = projected.fillna({"text": ""}).repartition(*_PART_KEY).distinct()

    newest_first = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        *map(F.desc, ["seq", "step", "text", "role"])
    )
    later_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    message_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = deduplicated.withColumns(
        {
            "later_resets": F.count_if(F.col("kind") != "delta").over(
                later_events_window
            ),
            "first_seq": F.min("seq").over(message_window),
            "speaker": F.first("role", ignorenulls=True).over(message_window),
        }
    )
    chunks = F.sort_array(F.collect_list(F.struct("seq", "step", "text")))["text"]
    messages = (
        annotated.filter("later_resets = 0")
        .groupBy(
            *_MESSAGE_KEY, "first_seq", F.coalesce("speaker", F.lit("")).alias("role")
        )
        .agg(
            F.array_join(chunks, "").alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("withdrawn"),
        )
    )
    return messages.filter("NOT withdrawn").drop("withdrawn")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    To reconstruct a conversation, concatenate its parts in ascending order, with the null-turn part last. One whose
    turns are all in ``[0, part_turns)`` is a single row. Loss spans hold the ``start`` and ``end`` offsets, in code
    points, of text from the trained roles. Messages within a turn are ordered by first event, role and text. Text is
    never truncated, and an empty log produces no rows. See ``resolve_messages`` for event edge cases.
    """
    header = F.concat(
        F.lit(template.opening),
        template.escaped(F.col("role")),
        F.lit(template.separator),
    )
    escaped = resolve_messages(events, part_turns).withColumns(
        {"head": header, "body": template.escaped(F.col("text"))}
    )
    rendered = F.concat("head", "body", F.lit(template.closing))
    part_window = Window.partitionBy(*_PART_KEY).orderBy(
        "turn", "first_seq", "role", "text", "message_id"
    )
    with_offsets = escaped.withColumn(
        "end", F.sum(F.length(rendered)).over(part_window) - len(template.closing)
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return with_offsets.groupBy(*_PART_KEY).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", rendered.alias("turn"))))[
                "turn"
            ],
            "",
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered chats and compute digests for validating them against their source.

    Returns, per conversation: ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans), and ``formatted_chars``. Hashing is
    sequential, so a conversation's parts stream through a single task, which holds only one part at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts = (part for block in blocks(batches) for part in block.to_pylist())
        digests = (
            (conv_id, *_digest_conversation(conv_parts, template))
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        return map(rows_to_columns, batched(digests, 10_000))

    partitioned = formatted.select(
        F.col("conv_id").cast("bigint"), "part", "text", "loss_spans"
    ).repartition("conv_id")
    return map_partitions(
        partitioned.sortWithinPartitions("conv_id", F.asc_nulls_last("part")),
        digest_partition,
        _DIGEST_SCHEMA,
    )


def _digest_conversation(
    parts: Iterator[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            span_text = template.unescaped(part["text"][span["start"] : span["end"]])
            loss_hash.update(span_text.encode())
            loss_chars += len(span_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
