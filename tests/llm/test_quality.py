import random
import re
from collections import Counter

import numpy as np

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillworks.llm.decision_list import learn_rules
from tillworks.llm.quality import (
    evaluate_quality,
    filter_documents_by_quality,
    learn_quality_rules,
)

BASE_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_row(id_, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        id_,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", " \n"], k=rng.randint(0, 60)))
        for _ in range(150)
    ]
    boundary_texts = [
        " ".join(["a b c d e"] * 2 + [f"w{i}" for i in range(n_unique)])
        for n_unique in (39, 40)
    ]
    corpus = [
        *enumerate([*random_texts, *boundary_texts, "x " * 6, "x " * 50_000]),
        *make_edge_case_documents(),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, corpus)), []
    )
    assert Counter(map(tuple, quality_df.select(BASE_COLUMNS).collect())) == Counter(
        reference_quality_row(*row) for row in corpus
    )


def test_learned_rules_reject_unlabelled_low_quality_text_and_keep_clean_text(spark):
    # Synthetic low-quality text: all uppercase, or pipe-separated words.
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " | ")}
    corpus = [
        (id_, corruptions.get(id_ % 6, str)(generate_text(id_, 40 + id_)))
        for id_ in range(300)
    ]
    docs_df = with_conflicting_columns(documents(spark, corpus))
    labels = [(id_, int(id_ % 6 > 1), 0) for id_ in range(200)] + [
        (2, None, 0),
        (None, 0, 0),
        (999, 0, 0),
    ]
    rules = learn_quality_rules(
        docs_df, table(spark, "labels", labels), max_documents=150
    )
    filtered_df = filter_documents_by_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        id_ for id_ in range(300) if id_ % 6 > 1
    }


def test_sequential_covering_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(3)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(
        {name: values[:3000] for name, values in features.items()}, noisy_labels[:3000]
    )
    predictions = np.any([rule.covers(features) for rule in rules], axis=0)
    assert (predictions == true_labels)[3000:].mean() > 0.98
    assert len(rules) <= 4


def test_empty_input_returns_no_rules_or_rows(spark):
    docs_df = documents(spark, [])
    assert learn_quality_rules(docs_df, table(spark, "labels", [(1, 0, 0)])) == []
    assert evaluate_quality(docs_df, []).collect() == []
