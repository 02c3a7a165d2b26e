"""Convert conversations to training examples: formatted text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once, with character offsets. Loss spans and
token offsets are both sorted, so a binary search finds the tokens in each span. The template's
markers are special tokens, so no token crosses a message boundary.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import sanitize_text
from cinelake.llm.tasks import batch_by_size, map_rows
from cinelake.llm.tokenizing import Vocabulary
from cinelake.operators.joins import lookup_summary

MAX_ROW_CHARS = 1 << 20

# Tokenize conversations in batches of up to this size to reuse the work for repeated words.
_CHARS_PER_BATCH = 1 << 22
_FORMATTED_SCHEMA = (
    "conv_id long, part long, is_whole boolean, n_turns long, text string, ids array<int>, "
    "loss_mask array<boolean>"
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of any marker or ``other_controls`` string. This prevents turn injection, and ``unescape``
    reverses it exactly. The loss covers the texts of ``trained_roles``, plus their end markers if
    ``train_on_end`` is set.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    other_controls: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
    )
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token
            for token in self.markers + self.other_controls
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        controls = self.markers + self.other_controls
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the formatted text and the start and end offsets of each loss span."""
        parts, spans, length = [], [], 0
        for role, text in turns:
            header = self.start + self.escape(role) + self.separator
            body = self.escape(text)
            body_start = length + len(header)
            length = body_start + len(body) + len(self.end)
            if role in self.trained_roles:
                spans.append(
                    (
                        body_start,
                        length if self.train_on_end else body_start + len(body),
                    )
                )
            parts += header, body, self.end
        return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by ``render`` back into the original turns."""
        turns = (
            turn.removeprefix(self.start) for turn in formatted.split(self.end)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.separator))) for turn in turns]


def chat_vocabulary(vocabulary: Vocabulary, template: ChatTemplate) -> Vocabulary:
    """Return the vocabulary with the template's markers. New markers get the next free ids."""
    return replace(vocabulary, markers=template.markers)


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    max_row_chars: int = MAX_ROW_CHARS,
) -> DataFrame:
    """Return ``n_turns``, formatted ``text``, token ``ids`` and ``loss_mask`` per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every row
    is a turn, including duplicates. Turns are ordered by ``turn`` (nulls first), role and text. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.

    A conversation longer than ``max_row_chars`` is distributed across tasks and split at turn
    boundaries into several rows, with ``is_whole`` false. Concatenating them in ``part`` order
    gives the unsplit result.
    """
    overhead = sum(map(len, template.markers))
    df = turns.select(
        "conv_id", "turn", *(sanitize_text(c).alias(c) for c in ("role", "text"))
    )
    n_chars = F.sum(F.length("role") + F.length("text") + overhead)
    sizes = df.groupBy("conv_id").agg((n_chars > max_row_chars).alias("is_long"))
    df = lookup_summary(df, sizes.where("is_long"), "conv_id", "left")
    # Range partitions split only where this key changes. The partition id lets duplicates split.
    split_key = F.when(F.col("is_long"), F.struct("turn", "role", "text", "origin"))
    df = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        "conv_id", split_key
    )
    sorted_df = df.sortWithinPartitions("conv_id", "turn", "role", "text")
    chat_vocab = chat_vocabulary(vocabulary, template)

    def render_chunks(rows: Iterator[tuple]) -> Iterator[tuple[str, np.ndarray, tuple]]:
        chunks = _chunk_turns(rows, max_row_chars, overhead)
        for part, (conv_id, is_long, chunk) in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            yield *template.render(chunk), (
                conv_id,
                part if is_long else 0,
                not is_long,
                len(chunk),
            )

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chats in batch_by_size(
            render_chunks(rows), lambda chat: len(chat[0]), _CHARS_PER_BATCH
        ):
            encodings = chat_vocab.encode_with_offsets(
                pa.array([text for text, _, _ in chats])
            )
            for (text, spans, metadata), (ids, starts) in zip(
                chats, encodings, strict=True
            ):
                yield *metadata, text, ids.view(np.int32), _token_span_mask(
                    starts, spans
                )

    input_df = sorted_df.select("conv_id", "is_long", "role", "text")
    return map_rows(input_df, format_partition, _FORMATTED_SCHEMA)


def _chunk_turns(
    rows: Iterator[tuple], max_chars: int, overhead: int
) -> Iterator[tuple[int | None, bool | None, list[Turn]]]:
    """Chunk each conversation's sorted turns by ``max_chars``. A longer turn is its own chunk."""
    for conv_key, conv_rows in groupby(rows, itemgetter(0, 1)):
        chunk, n_chars = [], 0
        for _, _, role, text in conv_rows:
            size = len(role) + len(text) + overhead
            if chunk and n_chars + size > max_chars:
                yield *conv_key, chunk
                chunk, n_chars = [], 0
            chunk.append((role, text))
            n_chars += size
        yield *conv_key, chunk


def _token_span_mask(token_starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that start within any span. Both inputs must be sorted."""
    mask = np.zeros(len(token_starts), bool)
    for start, end in token_starts.searchsorted(spans).tolist():
        mask[start:end] = True
    return mask
