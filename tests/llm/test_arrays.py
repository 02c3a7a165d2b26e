"""Test the vectorised text helpers against plain Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import normalizers

from cinelake.llm import arrays
from cinelake.llm.arrays import Ragged
from cinelake.llm.tokenizing import END_ID, Vocabulary
from tests.llm.corpora import make_edge_case_rows, split_words

_TEXT_FRAGMENTS = [
    *"aAzZ@[é É\n\t\r\x0b\x00\x1c\u00a0\u0085\u2003\u3000🎬1.",
    "'s",
    "  ",
    "abcdefghi",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
fast_settings = settings(max_examples=200, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_word_stream_matches_split_words(texts):
    sliced = Ragged.of_strings(pa.array(["skip", *texts])[1:])
    stream = arrays.word_stream(arrays.lower_ascii(sliced))
    expected = [
        "".join(f"{word} " for word in split_words(text, True)) + "\n" for text in texts
    ]
    assert stream.to_strings() == expected


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, size):
    stream = arrays.word_stream(Ragged.of_strings(pa.array(texts)))
    pairs = set()
    for text, hashes in zip(
        texts, arrays.shingle_hashes(arrays.word_hashes(stream), size)
    ):
        words = split_words(text)
        starts = range(max(len(words) - size + 1, bool(words)))
        pairs.update(
            zip((tuple(words[n : n + size]) for n in starts), hashes, strict=True)
        )
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_chunks_preserve_row_boundaries_and_order():
    texts = ["ab", "", "cde", "a long one", "", "f"]
    chunks = [
        chunk.to_strings() for chunk in Ragged.of_strings(pa.array(texts)).chunks(5)
    ]
    assert chunks == [["ab", "", "cde"], ["a long one"], ["", "f"]]


@fast_settings
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    encoded = [
        ids.tolist()
        for batch in vocabulary.encode(pa.array(texts), END_ID)
        for ids in batch
    ]
    assert encoded == list(map(plain_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding(vocabulary):
    tokenizer = vocabulary.new_tokenizer()
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.encode_special_tokens = True
    texts = [text or "" for _, text in make_edge_case_rows()]
    batches = Vocabulary(tokenizer.to_str()).encode(pa.array(texts), 7)
    expected = [[*encoding.ids, 7] for encoding in tokenizer.encode_batch(texts)]
    assert [ids.tolist() for batch in batches for ids in batch] == expected
