import random
from collections import Counter
from itertools import zip_longest

import pytest

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillworks.llm.toxicity import score_toxicity, train_toxicity_model

# Nonsense words used as placeholders for insults.
INSULTS = ["zorquat", "Zorquats", "BLIXEN", "crâtch", "yyelp"]


def make_toxicity_sample(id_):
    """Return (text, toxic sentence or None). Every fifth document has one toxic sentence."""
    sentences = [
        " ".join(generate_text(f"{id_}/{n}", 9).replace(".", "").split()) + ". "
        for n in range(2 + id_ % 20)
    ]
    if id_ % 5:
        return "".join(sentences), None
    rng = random.Random(id_)
    toxic_index = rng.randrange(len(sentences))
    sentences[toxic_index] = f"é {rng.choice(INSULTS)}, {sentences[toxic_index]}"
    return "".join(sentences), sentences[toxic_index]


@pytest.fixture(scope="module")
def model(sliced_spark):
    docs_df = documents(
        sliced_spark,
        [
            *((id_, make_toxicity_sample(id_)[0]) for id_ in range(400)),
            *make_edge_case_documents(),
        ],
    )
    labels = [(id_, 1, int(id_ % 5 == 0)) for id_ in range(400)] + [
        (800, 1, 1),
        (801, 1, None),
        (None, 1, 1),
    ]
    return train_toxicity_model(
        with_conflicting_columns(docs_df), table(sliced_spark, "labels", labels)
    )


def test_locates_unseen_toxic_sentences_using_only_document_labels(spark, model):
    cases = {id_: make_toxicity_sample(id_) for id_ in range(1000, 1200)}
    for row in score_toxicity(
        documents(spark, [(id_, text) for id_, (text, _) in cases.items()]), model
    ).collect():
        text, toxic_sentence = cases[row.doc_id]
        assert (row.score >= 0.7) == bool(toxic_sentence)
        assert row.n_sentences == text.count(". ")
        assert [
            text[span.start : span.start + span.length] for span in row.offending
        ] == [toxic_sentence] * bool(toxic_sentence)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    corpus = [
        *make_edge_case_documents(),
        (1, generate_text("long", 30_000) + ". " + " ".join(INSULTS)),
    ]
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, corpus)), model
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(id_ for id_, _ in corpus)
    assert [row.doc_id for row in actual if not 0 <= row.score < 0.5] == [1]
    assert [row.score for row in actual if row.doc_id in (800, 801)] == [0, 0]


@pytest.mark.parametrize("insult", INSULTS)
def test_clean_text_does_not_dilute_toxic_sentence_score(spark, model, insult):
    sentence = f"you {insult}, go away. "
    texts = [
        f"{generate_text('before', padding_words)}.\n{sentence}{generate_text('after', padding_words)}"
        for padding_words in (200, 10_000, 200_000)
    ]
    actual = sorted(score_toxicity(documents(spark, enumerate(texts)), model).collect())
    for text, row in zip(texts, actual, strict=True):
        assert row.score >= 0.7
        assert [
            text[span.start : span.start + span.length] for span in row.offending
        ] == [sentence]
        assert row.offending[0].score == actual[0].offending[0].score


def test_detects_standalone_insult_that_only_cooccurred_in_training(spark):
    def make_text(id_, insults):
        sentences = [
            " ".join(generate_text(f"{id_}/{n}", 9).replace(".", "").split())
            for n in range(8)
        ]
        return ". ".join(
            f"{sentence} {insult}"
            for sentence, insult in zip_longest(sentences, insults, fillvalue="")
        )

    insults_by_id = {
        id_: ["zorquat", "blixenwort"][: (id_ % 5 == 0) + (id_ % 10 == 0)]
        for id_ in range(300)
    }
    train_df = documents(
        spark,
        [
            (id_, make_text(id_, doc_insults))
            for id_, doc_insults in insults_by_id.items()
        ],
    )
    labels_df = table(
        spark,
        "labels",
        [
            (id_, 1, int(bool(doc_insults)))
            for id_, doc_insults in insults_by_id.items()
        ],
    )
    holdout_df = documents(
        spark, [(1000, make_text(1000, ["blixenwort"])), (1001, make_text(1001, []))]
    )
    scores = score_toxicity(
        holdout_df, train_toxicity_model(train_df, labels_df)
    ).collect()
    assert [row.doc_id for row in scores if row.score >= 0.7] == [1000]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), table(spark, "labels", []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "zorquat")]), model).first().score < 0.01
    )
