"""Test tokenization, hashing and batching without Spark."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm.corpus import iter_text_chunks
from foldwright.llm.words import TokenizedTexts, sequence_hashes

PARTS = [
    b"a",
    b"A",
    b"\x00",
    b" ",
    b"\t",
    b"\x0b",
    b"\x1c",
    "é".encode(),
    b"abcdefgh",
    b"z" * 31,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=12).map(b"".join), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_ngrams_are_equal(texts):
    tokens = TokenizedTexts.of(texts, lower=True)
    expected = [word for text in texts for word in text.lower().split()]
    assert [
        tokens.data[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert tokens.counts.tolist() == [len(text.split()) for text in texts]
    for ngram_size in (1, 3):
        ngrams = list(zip(*(expected[offset:] for offset in range(ngram_size))))
        hashes = sequence_hashes(tokens.hashes(), ngram_size).tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


@given(st.lists(st.text("ab", max_size=30), max_size=20), st.integers(1, 40))
@settings(deadline=None)
def test_chunks_preserve_all_texts_and_have_bounded_size(texts, max_bytes):
    chunks = [
        chunk
        for _, chunk in iter_text_chunks(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes
        )
    ]
    assert [text.decode() for chunk in chunks for text in chunk] == texts
    assert all(chunk and sum(map(len, chunk[1:])) <= max_bytes for chunk in chunks)
