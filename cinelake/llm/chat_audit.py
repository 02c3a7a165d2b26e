"""Round-trip audit: decode conversations from their token ids to verify that no data was lost."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from cinelake.llm.arrays import Ragged
from cinelake.llm.chat import ChatTemplate, chat_vocabulary
from cinelake.llm.tasks import Batches, map_rows, map_to_rows
from cinelake.llm.tokenizing import Vocabulary

_COUNT_FIELDS = "n_turns long, loss_chars long, formatted_chars long, n_tokens long"
_PARTS_SCHEMA = f"conv_id long, part long, is_whole boolean, turns binary, loss binary, {_COUNT_FIELDS}"
_DIGESTS_SCHEMA = (
    f"conv_id long, turns_sha256 string, loss_sha256 string, {_COUNT_FIELDS}"
)

# DuckDB reference query that computes the same digests directly from the ``conversations`` table.
CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), ''
                      ORDER BY turn NULLS FIRST, role, text) AS listed,
           string_agg(if(role = 'assistant', text, ''), ''
                      ORDER BY turn NULLS FIRST, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listed) AS turns_sha256,
       length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
"""


def audit_chats(
    formatted: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Summarise each conversation from ``format_chats`` using only ``ids`` and ``loss_mask``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` describe the unescaped text selected by the mask. Hashing is sequential, so
    the decoded parts of a long conversation are streamed in order through a single task.
    """
    chat_vocab = chat_vocabulary(vocabulary, template)

    def decode_partition(batches: Batches) -> Iterator[tuple]:
        rows = chain.from_iterable(_decode(batch, chat_vocab) for batch in batches)
        for (conv_id, part, is_whole), text, masked, n_tokens in rows:
            turns, loss = template.parse(text), template.unescape(masked)
            payloads = (
                "".join(f"{role}\n{body}\n" for role, body in turns).encode(),
                loss.encode(),
            )
            if is_whole:
                payloads = [sha256(payload).digest() for payload in payloads]
            yield conv_id, part, is_whole, *payloads, len(turns), len(loss), len(
                text
            ), n_tokens

    encoded = formatted.select("conv_id", "part", "is_whole", "ids", "loss_mask")
    parts = map_to_rows(encoded, decode_partition, _PARTS_SCHEMA).repartition("conv_id")
    digests = map_rows(
        parts.sortWithinPartitions("conv_id", "part"), _merge_parts, _DIGESTS_SCHEMA
    )
    leading_columns = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    return digests.select(*leading_columns, "formatted_chars", "n_tokens")


def _decode(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[tuple[tuple, str, str, int]]:
    """Yield each row's keys, full text, text selected by the loss mask, and token count."""
    for ids in Ragged.of_lists(batch["ids"]).chunks():
        rows, batch = batch[: len(ids)], batch[len(ids) :]
        masked = ids.where(rows["loss_mask"].flatten().to_numpy(zero_copy_only=False))
        keys = zip(*rows.select(["conv_id", "part", "is_whole"]).to_pydict().values())
        yield from zip(
            keys, *map(vocabulary.decode, (ids, masked)), ids.lengths.tolist()
        )


def _merge_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each conversation's parts into digests and totals. Unsplit ones are already hashed."""
    for (conv_id, is_whole), conv_parts in groupby(parts, itemgetter(0, 2)):
        hashers, totals = (sha256(), sha256()), (0, 0, 0, 0)
        for _, _, _, turns, loss, *counts in conv_parts:
            hashers[0].update(turns)
            hashers[1].update(loss)
            totals = tuple(map(sum, zip(totals, counts)))
        digests = (turns, loss) if is_whole else (hasher.digest() for hasher in hashers)
        yield conv_id, *(digest.hex() for digest in digests), *totals
