"""Quality filtering by two fixed rules and a learned decision list, all as built-in expressions.

Statistics and verdicts are computed in one pass over whole texts, without a shuffle. A null text
counts as empty: all its statistics are 0 and it fails. Each row is judged alone, so repeated rows and
rows with null ids are treated like any other.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.decision_list import Rule, first_matching_rule, learn_rules
from tillworks.llm.expressions import (
    WORD,
    count_matches,
    with_value_evaluated_once,
    let,
    make_struct,
    safe_ratio,
    text_or_empty,
    split_words,
)
from tillworks.llm.tables import sample_labelled_texts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
MAX_TRAINING_DOCUMENTS = 20_000


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> list[Rule]:
    """Rules that reject documents like those whose ``quality`` is 0 in ``labels``.

    They are fitted to the statistics of at most ``max_documents`` labelled documents, chosen by a
    hash of the id, without those that the base rules reject anyway. Unless both good and bad examples
    are left, the list is empty and rejects nothing.
    """
    examples = _apply_quality_rules(
        sample_labelled_texts(docs, labels, "quality", max_documents), []
    ).filter("kept")
    table = examples.select(
        "row.doc_id", "row.label", _build_features(F.col("value")).alias("features")
    )
    rows = sorted(table.collect())
    names = table.schema["features"].dataType.names
    matrix = np.array([row.features for row in rows], float).reshape(-1, len(names))
    return learn_rules(
        dict(zip(names, matrix.T)), np.array([not row.label for row in rows], bool)
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id``, the `text_statistics`, ``base_failed``, ``kept`` and the ``rule`` that rejects, if any.

    A document fails the base if it has under 10 words, or over a fifth of them in repeated windows.
    It is kept if it passes that and no learned rule covers it. Other input columns are ignored.
    """
    return _apply_quality_rules(docs, rules).select(
        "row.doc_id", "value.*", "base_failed", "kept", "rule"
    )


def filter_documents_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns unchanged."""
    return _apply_quality_rules(docs, rules).filter("kept").select("row.*")


def text_statistics() -> Column:
    """A struct of counts over ``text``.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words inside five-word windows that occur more than once, the first occurrence included.
    """
    text = text_or_empty()

    def counts(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_digits": count_matches(text, "[0-9]"),
            "n_stops": count_matches(text, "[.!?]"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in measures.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: counts(words, lines)),
    )


def _build_features(counts: Column) -> Column:
    return make_struct(
        symbols_per_word=safe_ratio(counts.n_symbols, counts.n_words),
        repeated_word_share=safe_ratio(counts.n_repeat_words, counts.n_words),
        capital_share=safe_ratio(counts.n_capitals, counts.word_chars),
        duplicate_line_share=safe_ratio(counts.n_dup_lines, counts.n_lines),
        digit_share=safe_ratio(counts.n_digits, counts.word_chars),
        mean_word_length=safe_ratio(counts.word_chars, counts.n_words),
        stops_per_word=safe_ratio(counts.n_stops, counts.n_words),
        words_per_line=safe_ratio(counts.n_words, counts.n_lines),
        n_words=counts.n_words,
    )


def _apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    counts = F.col("value")
    failed = (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )
    rule = first_matching_rule(rules, _build_features(counts))
    return with_value_evaluated_once(docs, text_statistics()).withColumns(
        {"base_failed": failed, "rule": rule, "kept": ~failed & rule.isNull()}
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows brings equal ones together, so a text of any length costs n log n."""

    def starts_of_repeats(ranked: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (F.get(ranked, place + step).window for step in (-1, 1))
            return (entry.window == before) | (entry.window == after)

        return F.sort_array(F.filter(ranked, has_twin).start)

    def words_covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, place: F.least(
                start - F.get(starts, place - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def measure(windows: Column) -> Column:
        ranked = F.sort_array(
            F.transform(
                windows, lambda window, start: make_struct(window=window, start=start)
            )
        )
        any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            any_repeat, let(let(ranked, starts_of_repeats), words_covered)
        ).otherwise(0)

    firsts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    windows = F.transform(
        firsts, lambda first: F.array_join(F.slice(words, first, WINDOW_WORDS), " ")
    )
    return F.when(F.size(words) > WINDOW_WORDS, let(windows, measure)).otherwise(0)
