from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillworks.llm.encoding import get_encoder
from tillworks.llm.hilbert import hilbert_keys
from tillworks.llm.packing import assemble_sequences, pack_documents
from tillworks.llm.vocabularies import BYTE_LEVEL_BPE, get_vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *"aZ9 .,!'\n\t\x1c\x85  é×ß日🙂",
    "  ",
    "'s",
    "the",
    " word",
    "<|endoftext|>",
]


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary():
    return get_vocabulary_path(BYTE_LEVEL_BPE)


def test_chunks_reconstruct_documents_and_fill_sequences(sliced_spark, vocabulary):
    corpus = [
        *((id_, generate_text(id_ % 25, id_ % 25 * 9)) for id_ in range(60)),
        *make_edge_case_documents(),
    ]
    chunks = pack_documents(
        with_conflicting_columns(documents(sliced_spark, corpus)), vocabulary
    ).collect()
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id, chunk.lap])
        reconstructed[chunk.doc_id, chunk.lap] += unpack_token_ids(chunk.ids)
    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = [
        (id_, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for id_, text in corpus
    ]
    assert Counter(
        (id_, *token_ids) for (id_, _), token_ids in reconstructed.items()
    ) == Counter(expected)
    global_offset = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(global_offset, 1024)
        assert (
            0 < chunk.length == len(unpack_token_ids(chunk.ids)) <= 1024 - chunk.offset
        )
        assert chunk.doc_tokens == len(reconstructed[chunk.doc_id, chunk.lap])
        global_offset += chunk.length


def test_packing_groups_by_topic_and_is_deterministic(spark, vocabulary):
    corpus = [
        (id_, generate_text(id_, 300, SYLLABLES[id_ % 4 :: 4])) for id_ in range(120)
    ]
    first_run, second_run = (
        pack_documents(documents(spark, rows), vocabulary)
        .orderBy("sequence_id", "offset")
        .collect()
        for rows in (corpus, corpus[::-1])
    )
    topics = [chunk.doc_id % 4 for chunk in first_run if chunk.start == 0]
    assert first_run == second_run
    assert sum(left == right for left, right in pairwise(topics)) > 0.8 * len(topics)


@pytest.mark.parametrize(("words", "last"), [(10, 8), (11, 4)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, words, last
):
    chunks_df = pack_documents(
        documents(spark, [(1, " a" * words)]), vocabulary, sequence_tokens=8
    )
    sequences = (
        assemble_sequences(chunks_df, sequence_tokens=8, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [len(unpack_token_ids(row.ids)) for row in sequences] == [8, last]
    assert unpack_token_ids(sequences[1].ids)[words - 8 :] == [0] + [7] * (
        last + 7 - words
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL_BPE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = get_encoder(get_vocabulary_path(name).read_text(encoding="utf-8"))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        fragments, fragment_token_ids = encoder.encode(pa.array(texts))
        actual = [
            fragment_token_ids.take(fragments.codes[a:b]).flatten().to_pylist()
            for a, b in pairwise(fragments.bounds)
        ]
        assert actual == [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
