"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Labels are document-level only. Each sentence gets a probability from its features, the probabilities are
combined with noisy-OR, and the feature weights are fitted to the document labels. The same sentence scores
then identify the offending sentences. A feature (``cue``) is a word or a word prefix such as ``idio-``;
features are learned from the labelled texts, regardless of their language.

A sentence ends at a line break, or at terminal punctuation followed by whitespace.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    Fragments,
    lengths_to_offsets,
    make_byte_class,
    split_texts,
    in_byte_class,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    slice_text_batches,
)
from tillworks.llm.noisy_or import Bags, NoisyOr, fit_noisy_or, probability
from tillworks.llm.tables import select_id_and_text, sample_labelled_texts
from tillworks.scratch import materialize_with_metric

MAX_TRAINING_DOCUMENTS = 30_000
MAX_FEATURES = 5_000
# Minimum log-likelihood ratio in favour of toxic documents for a feature to be selected.
MIN_EVIDENCE = 4.0
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
SENTENCE_THRESHOLD = 0.5
WORD_BYTES = make_byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
SCORES_SCHEMA = (
    "doc_id bigint, score double, n_sentences bigint, "
    "offending array<struct<start: bigint, length: bigint, score: double>>"
)


class ToxicityModel(NamedTuple):
    cues: list[str]
    scorer: NoisyOr


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on at most ``max_documents`` documents that have a ``toxic`` value in ``labels``.

    Spark counts the features and encodes the documents; only the sparse encodings are collected to the
    driver for fitting. Without toxic examples the model has no features and scores every text near 0.
    """
    sample_df, rate = materialize_with_metric(
        sample_labelled_texts(docs, labels, "toxic", max_documents),
        "(sum(IF(label, length(text), 0)) + 1) / (sum(length(text)) + 2)",
    )
    cues, credibility = _select_features(sample_df, rate or 0.5, max_features)
    encoded_df = sample_df.mapInArrow(
        partial(_encode_batches, cues=cues),
        "doc_id bigint, label boolean, size bigint, sentences array<array<int>>",
    )
    table = encoded_df.toArrow().sort_by("doc_id")
    sentences = table["sentences"].combine_chunks()
    bags = Bags(
        table["size"].to_numpy(),
        pc.list_parent_indices(sentences).to_numpy(),
        pc.list_parent_indices(sentences.flatten()).to_numpy(),
        sentences.flatten().flatten().to_numpy(),
    )
    return ToxicityModel(
        cues, fit_noisy_or(bags, table["label"].to_numpy(), credibility)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = SENTENCE_THRESHOLD
) -> DataFrame:
    """Score each full text and return ``doc_id``, ``score``, ``n_sentences`` and the ``offending`` sentences.

    For a document scoring at least ``threshold``, ``offending`` lists the sentences that also reach it, or the
    top-scoring ones if none do. Each has a zero-based ``start`` and a ``length``, both in code points. Scores
    depend only on the text; null or empty text scores 0. Returns one row per input row and ignores other columns.
    """
    return select_id_and_text(docs).mapInArrow(
        partial(_score_batches, model=model, threshold=threshold), SCORES_SCHEMA
    )


def _select_features(
    sample_df: DataFrame, rate: float, limit: int
) -> tuple[list[str], np.ndarray]:
    """Select features overrepresented in toxic documents, given those documents' share ``rate`` of all text.

    Also return the probability that each association is genuine, adjusted for the number of features tested.
    """
    counts_df, num_candidates = materialize_with_metric(
        sample_df.mapInArrow(_count_features, "cue string, toxic bigint, seen bigint")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    )
    log_likelihood_ratio = F.expr(
        f"toxic * ln(toxic / seen / {rate}D) + (seen - toxic) * ln(greatest(seen - toxic, 1) / seen / {1 - rate}D)"
    )
    scored_df = counts_df.filter(f"toxic > 1 AND toxic > {rate}D * seen").withColumn(
        "evidence", log_likelihood_ratio
    )
    top_rows = (
        scored_df.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "cue")
        .take(limit)
    )
    return [row.cue for row in top_rows], 1 / (
        1 + num_candidates * np.exp([-row.evidence for row in top_rows])
    )


def _split_words(texts: pa.Array) -> Fragments:
    """Split texts into words, keeping each word's trailing punctuation and whitespace."""

    def find_word_starts(data: np.ndarray) -> np.ndarray:
        is_word_byte = in_byte_class(data, WORD_BYTES)
        return is_word_byte & ~np.roll(is_word_byte, 1)

    return split_texts(texts, find_word_starts)


def _extract_candidate_features(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return aligned arrays of word indices and candidate features (normalized words and their prefixes)."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    lengths = pc.utf8_length(normalized).to_numpy()
    word_ids = [np.flatnonzero(lengths)]
    cues = [normalized.filter(lengths > 0)]
    for length in PREFIX_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length))
        cues.append(
            pc.utf8_replace_slice(normalized.take(word_ids[-1]), length, 2**31 - 1, "-")
        )
    return np.concatenate(word_ids), pa.concat_arrays(cues)


def _find_feature_occurrences(
    words: Fragments, word_ids: np.ndarray, cues: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (segment, feature) pairs, given each word's document or sentence in ``segment_ids``."""
    counts = np.bincount(word_ids, minlength=len(words.distinct))
    positions = np.flatnonzero((counts > 0)[words.codes])
    codes = words.codes[positions]
    feature_ids = cues[np.argsort(word_ids)][
        concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])
    ]
    pairs = np.sort(
        np.repeat(segment_ids[positions], counts[codes]) << 32 | feature_ids
    )
    return np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = _split_words(batch["text"])
        word_ids, cues = _extract_candidate_features(words.distinct)
        cues = cues.dictionary_encode()
        doc, feature = _find_feature_occurrences(
            words, word_ids, cues.indices.to_numpy(), parent_indices(words.bounds)
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[doc]
        feature_names = cues.dictionary.cast(pa.string())
        count = partial(np.bincount, minlength=len(feature_names))
        yield pa.record_batch(
            {
                "cue": feature_names,
                "toxic": count(feature[is_toxic]),
                "seen": count(feature),
            }
        )


def _build_sentence_bags(
    words: Fragments, cues: list[str]
) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Return documents as bags of sentences, plus the start and end word offsets of each sentence with a feature."""
    is_sentence_end = pc.match_substring_regex(
        words.distinct, r"[.!?]\S*\s|\n"
    ).to_numpy(zero_copy_only=False)
    is_start = np.append(True, is_sentence_end[words.codes])
    is_start[words.bounds] = True
    word_ids, candidates = _extract_candidate_features(words.distinct)
    vocab_ids = (
        pc.index_in(candidates, pa.array(cues, candidates.type))
        .fill_null(-1)
        .to_numpy()
    )
    sentence, feature = _find_feature_occurrences(
        words,
        word_ids[vocab_ids >= 0],
        vocab_ids[vocab_ids >= 0],
        np.cumsum(is_start) - 1,
    )
    runs = run_offsets(sentence)
    sentence_offsets = np.flatnonzero(is_start)
    start = sentence_offsets[sentence[runs[:-1]]]
    end = sentence_offsets[sentence[runs[:-1]] + 1]
    doc = np.searchsorted(words.bounds, start, "right") - 1
    return (
        Bags(
            segment_sums(is_start[:-1], words.bounds),
            doc,
            parent_indices(runs),
            feature,
        ),
        start,
        end,
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], cues: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        bags, _, _ = _build_sentence_bags(_split_words(batch["text"]), cues)
        sentences = _to_list_array(
            pa.array(bags.feature, pa.int32()), bags.instance, len(bags.bag)
        )
        columns = {
            "size": bags.sizes,
            "sentences": _to_list_array(sentences, bags.bag, len(batch)),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], **columns}
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = _split_words(batch["text"])
        bags, start, end = _build_sentence_bags(words, model.cues)
        scores, _, doc_scores = map(probability, model.scorer.hazards(bags))
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, bags.bag, scores)
        is_offending = (doc_scores >= threshold)[bags.bag] & (
            scores >= np.minimum(max_scores, threshold)[bags.bag]
        )
        doc = bags.bag[is_offending]
        start = start[is_offending]
        end = end[is_offending]
        offsets = lengths_to_offsets(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        )
        spans = pa.StructArray.from_arrays(
            [
                offsets[start] - offsets[words.bounds[doc]],
                offsets[end] - offsets[start],
                scores[is_offending],
            ],
            ["start", "length", "score"],
        )
        columns = {
            "score": doc_scores,
            "n_sentences": bags.sizes,
            "offending": _to_list_array(spans, doc, len(batch)),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _to_list_array(
    values: pa.Array, parent_ids: np.ndarray, num_lists: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_ids, minlength=num_lists)), values
    )
