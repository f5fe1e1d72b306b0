"""Check batch tokenization and word hashing against per-text results."""

from __future__ import annotations

from itertools import chain, product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.support.words import Words
from tests.llm.corpora import ascii_lower, words

TEXTS = st.lists(
    st.none()
    | st.text()
    | st.text("aAÉ\x00\x08\t\n\v\f\r\x0e\x1f \x85\xa0", max_size=40),
    max_size=6,
)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_batch_tokenization_matches_per_text_reference(texts, lower):
    expected = [words(ascii_lower(text) if lower else text) for text in texts]
    actual = Words(pa.array(["cut off", *texts])[1:], lower)
    assert actual.counts.tolist() == list(map(len, expected))
    assert actual.vocabulary.take(actual.ids).to_pylist() == list(chain(*expected))
    assert actual.last_bytes.tolist() == [
        word.encode()[-1] for word in chain(*expected)
    ]
    assert actual.hashes.tolist() == [
        Words(pa.array([word])).hashes[0] for word in chain(*expected)
    ]


def test_no_hash_collisions_for_words_differing_in_length_one_byte_or_chunk_order():
    padded = {"a" + "\0" * size for size in range(40)} | {
        "\0" * size for size in range(1, 40)
    }
    mutated = {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len, suffix_len in product(range(40), repeat=2)
    }
    reordered = set(map("".join, product(["a" * 8, "b" * 8, "c" * 8], repeat=6)))
    distinct_words = [*(padded | mutated | reordered)]
    assert len(set(Words(pa.array(distinct_words)).hashes)) == len(distinct_words)
