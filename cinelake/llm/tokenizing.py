"""Tokenization with a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from cinelake.llm.arrays import END, SPACE, Ragged

DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 2

# Chunk size for word deduplication (slightly over one batch), and limits for the word cache shared
# across chunks. These bound worker memory and never affect the token ids.
_SHARING_BYTES = 9 * 1024 * 1024
_REMEMBERED_WORDS = 1 << 18
_LONGEST_REMEMBERED = 32
_DECAY_FACTOR = 0.9
_WORDS_PER_CALL = 256
# Unlike Arrow's default allocator, the system allocator lets NumPy reuse freed memory.
_MEMORY_POOL = pa.system_memory_pool()

# Lookup by the last two bytes of each non-ASCII character that is whitespace in any Unicode version.
_UNICODE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"]
_IS_UNICODE_SPACE_SUFFIX = np.zeros((256, 256), bool)
_IS_UNICODE_SPACE_SUFFIX[
    tuple(zip(*(space.encode()[-2:] for space in _UNICODE_SPACES)))
] = True

# A byte-level vocabulary maps visible bytes to themselves and the rest, in order, to U+0100 and up.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = dict(enumerate(_INVISIBLE_BYTES, 256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized in the task closure so executors do not need the file.

    Without ``markers``, special token strings in the input are encoded as ordinary text. With
    ``markers``, each marker and special token is a single token, and new markers are assigned the
    next available ids.
    """

    definition: str
    markers: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level BPE file in ``TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"))

    def new_tokenizer(self) -> Tokenizer:
        """Create a tokenizer with padding and truncation disabled.

        Parallelism is off by default because each task has a single core.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.add_special_tokens(list(self.markers))
        tokenizer.encode_special_tokens = not self.markers
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[Ragged]:
        """Yield token ids in chunks, appending ``end_id`` to each text and adding nothing else."""
        encoder = _encoder(self)
        for chunk in Ragged.of_strings(texts).chunks(_SHARING_BYTES):
            encoded = (
                encoder.by_word(chunk)
                if encoder.splits_at_spaces
                else encoder.whole(chunk)
            )
            yield from (ids.ending_with(end_id) for ids in encoded)

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and their starting character offsets."""
        encoder = _encoder(self)
        for chunk in Ragged.of_strings(texts).chunks(_SHARING_BYTES):
            yield from encoder.with_offsets(chunk)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to text, including markers and special tokens."""
        return _encoder(self).decode(ids)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = vocabulary.new_tokenizer()
        self.added = self.tokenizer.get_added_tokens_decoder()
        self.splits_at_spaces = _splits_at_spaces(
            json.loads(vocabulary.definition)
        ) and (
            not vocabulary.markers
            or all(map(_stays_within_a_word, self.added.values()))
        )
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))
        self.known_uses = np.empty(0, np.float32)

    @cached_property
    def spellings(self) -> Ragged:
        """The byte sequence for each token id in a byte-level vocabulary."""
        ids = range(max(self.tokenizer.get_vocab().values()) + 1)
        tokens = [self.tokenizer.id_to_token(token_id) or "" for token_id in ids]
        for token_id, token in self.added.items():
            tokens[token_id] = token.content.encode().decode("latin-1")
        data = "".join(tokens).translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        return Ragged.of_lengths(
            np.frombuffer(data, np.uint8), np.fromiter(map(len, tokens), int)
        )

    def with_offsets(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not self.splits_at_spaces:
            for text in texts.to_strings():
                encoding = self.tokenizer.encode(text, add_special_tokens=False)
                starts = np.array([start for start, _ in encoding.offsets], np.int64)
                yield np.array(encoding.ids, np.uint32), starts
            return
        # Byte-level tokens cover the text without gaps or overlaps, but may start mid-character.
        is_continuation = self.spellings.holding(self.spellings.values >> 6 == 0b10)
        n_chars_started = is_continuation.lengths - is_continuation.sums(int)
        n_chars_spanned = n_chars_started + is_continuation.heads(1).sums(int)
        for ids in chain.from_iterable(self.by_word(texts)):
            yield ids, n_chars_started.take(ids).cumsum() - n_chars_spanned.take(ids)

    def decode(self, ids: Ragged) -> list[str]:
        if not self.splits_at_spaces:
            return [
                self.tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in ids
            ]
        tokens = Ragged.of_strings(self.spellings.to_binary().take(ids.values))
        texts = Ragged(tokens.values, tokens.bounds[ids.bounds])
        return [text.tobytes().decode(errors="replace") for text in texts]

    def whole(self, texts: Ragged) -> Iterator[Ragged]:
        for chunk in texts.chunks():
            strings = chunk.to_strings()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(enc.ids for enc in encodings), np.uint32
            )
            yield Ragged.of_lengths(ids, np.array([len(enc) for enc in encodings]))

    def by_word(self, texts: Ragged) -> Iterator[Ragged]:
        """Yield the same ids as ``whole`` by encoding each distinct word once and looking it up."""
        words, chunk_offsets = zip(*map(_split_into_words, texts.chunks()))
        all_words = pa.chunked_array([self.known_words, *words])
        all_words = pc.dictionary_encode(
            all_words, memory_pool=_MEMORY_POOL
        ).combine_chunks(_MEMORY_POOL)
        del words
        n_cached = len(self.known_words)
        new_words = Ragged.of_strings(all_words.dictionary[n_cached:]).chunks()
        ids_by_word = pa.concat_arrays(
            [self.known_ids, *map(self._encode_words, new_words)], _MEMORY_POOL
        )
        word_indices = all_words.indices[n_cached:]
        self._remember(all_words.dictionary, ids_by_word, word_indices.to_numpy())
        for word_offsets in chunk_offsets:
            ids = Ragged.of_lists(ids_by_word.take(word_indices[: word_offsets[-1]]))
            word_indices = word_indices[word_offsets[-1] :]
            yield Ragged(ids.values, ids.bounds[word_offsets])

    def _remember(
        self, words: pa.Array, ids: pa.Array, word_indices: np.ndarray
    ) -> None:
        """Cache the most frequent short words, applying exponential decay to earlier counts."""
        counts = np.bincount(word_indices, minlength=len(words)).astype(np.float32)
        counts[: len(self.known_uses)] += _DECAY_FACTOR * self.known_uses
        retained = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _LONGEST_REMEMBERED
        )
        if len(retained) > _REMEMBERED_WORDS:
            by_frequency = np.argpartition(-counts[retained], _REMEMBERED_WORDS)
            retained = np.sort(retained[by_frequency[:_REMEMBERED_WORDS]])
        self.known_words = pc.take(words, retained, memory_pool=_MEMORY_POOL)
        self.known_ids = pc.take(ids, retained, memory_pool=_MEMORY_POOL)
        self.known_uses = counts[retained]

    def _encode_words(self, words: Ragged) -> pa.Array:
        """Encode multiple words per call where safe, then split the ids by word byte length."""
        is_boundary = ~_is_safe_split(words.values, words.bounds)
        is_boundary[::_WORDS_PER_CALL] = True
        chunks = self.whole(Ragged(words.values, words.bounds[is_boundary]))
        ids = np.concatenate([chunk.values for chunk in chunks])
        token_ends = self.spellings.lengths[ids].cumsum()
        return Ragged(
            ids, np.searchsorted(token_ends, words.bounds, "right")
        ).to_lists()


_encoder = lru_cache(maxsize=1)(_Encoder)


def _splits_at_spaces(definition: dict) -> bool:
    """Check for a plain byte-level BPE, whose tokens never span a word and the following space."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    affixes = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not (
            pre_tokenizer["add_prefix_space"] or definition.get("normalizer") or affixes
        )
        and not model.get("dropout")
    )


def _stays_within_a_word(token: AddedToken) -> bool:
    is_context_sensitive = token.lstrip or token.rstrip or token.single_word
    return not is_context_sensitive and token.content.split() == [token.content]


def _is_safe_split(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a space or line feed preceded by a visible character."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    prev2 = padded[positions]
    prev = padded[positions + 1]
    current = padded[positions + 2]
    is_visible = (prev > SPACE) & ~_IS_UNICODE_SPACE_SUFFIX[prev2, prev]
    return ((current == SPACE) | (current == END)) & is_visible


def _split_into_words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading whitespace, and the word offset of each text."""
    spaces = np.flatnonzero(texts.values <= SPACE)
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[spaces] = _is_safe_split(texts.values, spaces)
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(texts.values, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.bounds
    )
