import re
from collections import Counter
from functools import cache
from itertools import batched

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillworks.llm.token_counts import (
    FALLBACK_PENALTY,
    UnigramModel,
    count_tokens,
    read_piece_scores,
    segment,
)
from tillworks.llm.vocabularies import SENTENCE_PIECES, get_vocabulary_path


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(get_vocabulary_path(SENTENCE_PIECES))


@pytest.fixture(scope="module")
def model(scores):
    return UnigramModel(scores)


def test_counts_match_per_word_viterbi_reference(spark, scores, model):
    fallback_score = min(scores.values()) - FALLBACK_PENALTY
    max_piece_len = max(map(len, scores))

    @cache
    def run_viterbi(word):
        forward = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            candidates = [
                (forward[-1][0] + n_bytes * fallback_score, forward[-1][1] + n_bytes)
            ]
            for start in range(max(end - max_piece_len, 0), end):
                if word[start:end] in scores:
                    candidates.append(
                        (
                            forward[start][0] + scores[word[start:end]],
                            forward[start][1] + 1,
                        )
                    )
            forward.append(max(candidates))
        return forward[-1]

    def reference_count_row(id_, text):
        word_results = [
            run_viterbi(word)
            for word in re.findall(" [^ ]*", f" {text}" if text else "")
        ]
        return (
            id_,
            len(word_results),
            sum(count for _, count in word_results),
            round(sum(score for score, _ in word_results), 2),
        )

    corpus = [
        *((id_, generate_text(id_, 80)) for id_ in range(20)),
        (50, "unbroken" * 4000),
        *make_edge_case_documents(),
    ]
    actual = count_tokens(
        with_conflicting_columns(documents(spark, corpus)), model
    ).collect()
    assert Counter((*row[:3], round(row[3], 2)) for row in actual) == Counter(
        reference_count_row(*row) for row in corpus
    )


@pytest.mark.parametrize("at_once", [12, 10_000])
def test_counts_match_independent_unigram_tokenizer(scores, model, at_once):
    words = sorted(
        {
            f" {word}"
            for word in re.findall(
                r"\w+", generate_text(1, 3000) + " naïve Straße tokenization"
            )
        }
    )
    reference_tokenizer = Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    counts = [
        count
        for batch in batched(words, at_once)
        for count in segment(pa.array(batch), model)[0]
    ]
    assert counts == [len(reference_tokenizer.tokenize(word)) for word in words]


@pytest.mark.parametrize("copies", [1, 5])
def test_prefers_most_likely_segmentation_over_longest_match(copies):
    model = UnigramModel({"a": -1, "ab": -1, "bcd": -1, "c": -5, "d": -5})
    counts, scores = segment(pa.array(["abcd", "ab", "abc", "é"] * copies), model)
    assert counts.tolist() == [2, 1, 2, 2] * copies
    assert scores.tolist() == [-2, -1, -6, -30] * copies


def test_empty_input_returns_no_counts(spark, model):
    assert count_tokens(documents(spark, []), model).collect() == []
