"""Token counting with a unigram model (Kudo, ACL 2018), using dynamic programming on a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it, so the distinct pre-tokens of
many documents share one trie. Each node's forward score is computed once, and terminal nodes store
the token count. Document totals are sums of those counts, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillworks.llm.arrays import (
    SLICE_BYTES,
    split_texts,
    flatten_bytes,
    slice_text_batches,
)
from tillworks.llm.tables import select_id_and_text

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Byte fallback tokens for unknown characters score this much below the rarest piece.
FALLBACK_PENALTY = 10.0
# With this many pre-tokens or fewer left in a level, a scalar loop is faster than vectorized operations.
SPARSE_LEVEL_THRESHOLD = 8


class UnigramModel:
    """Vocabulary pieces and their log probabilities, stored as a UTF-8 byte trie. A space marks a word's start."""

    def __init__(self, scores: Mapping[str, float]):
        fallback_score = min(scores.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {piece.encode(): score for piece, score in scores.items() if piece}
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        # Numbering states in breadth-first order also sorts the edges, and edge i leads to state i + 1.
        states = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.successor = {
            states[prefix[:-1]] << 8 | prefix[-1]: state
            for prefix, state in states.items()
            if prefix
        }
        self.edges = np.array(list(self.successor))
        self.scores = np.array([pieces.get(prefix, -np.inf) for prefix in states])

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning the root (0) where no transition exists."""
        edge_keys = states << 8 | next_bytes
        indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(self.edges[indices] == edge_keys, indices + 1, 0)

    def finish(
        self, paths: list[tuple[int, int, float]], tail: bytes
    ) -> tuple[int, float]:
        """Extend a `segment` node's active paths over ``tail`` and return the pre-token's token count and score."""
        successor = self.successor
        piece_score = memoryview(self.scores)
        for byte in tail:
            paths = [
                (state, count, score)
                for prev, count, score in paths
                if (state := successor.get(prev << 8 | byte))
            ]
            state, count, score = max(
                paths, key=lambda path: path[2] + piece_score[path[0]]
            )
            paths.insert(0, (0, count + 1, score + piece_score[state]))
        return paths[0][1:]


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Read the pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities. BPE models store integer ranks, which are converted using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        n
        for n in range(len(processor))
        if not any(check(n) for check in special_checks)
    ]
    scores = np.array([processor.get_score(n) for n in ids])
    if (scores == scores.round()).all():
        likelihoods = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(likelihoods / likelihoods.sum())
    return {
        processor.id_to_piece(n).replace(WORD_START, " "): float(score)
        for n, score in zip(ids, scores)
    }


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, and the best segmentation's ``n_tokens`` and ``log_probability``.

    As in SentencePiece, a leading space is added and a pre-token begins at every space. Out-of-vocabulary
    characters fall back to bytes. Null and empty texts have 0 tokens. Texts and pre-tokens have no length
    limit. Each input row produces one output row; other columns are ignored.
    """
    text = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text"))
    return (
        select_id_and_text(docs)
        .withColumn("text", text)
        .mapInArrow(
            partial(_count_batch_tokens, model=model),
            "doc_id bigint, n_pretokens bigint, n_tokens bigint, log_probability double",
        )
    )


def segment(pretokens: pa.Array, model: UnigramModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each non-empty pre-token's best (Viterbi) segmentation.

    The trie is built one level at a time. Each node in a level has a row whose column ``k`` tracks
    the candidate piece starting ``k`` bytes earlier: its state in the model's trie, and the forward
    score and token count of the ancestor node where it starts.
    """
    data, offsets = flatten_bytes(pretokens)
    lengths = np.diff(offsets)
    terminal_counts = np.zeros(len(lengths), np.int64)
    terminal_scores = np.zeros(len(lengths))
    pending = np.arange(len(lengths))
    nodes = np.zeros(len(lengths), np.int64)
    states, counts, scores = (
        np.zeros((1, 1), np.int64),
        np.zeros((1, 1), np.int64),
        np.zeros((1, 1)),
    )
    depth = 0
    while len(pending) > SPARSE_LEVEL_THRESHOLD:
        edges, nodes = np.unique(
            nodes << 8 | data[offsets[pending] + depth], return_inverse=True
        )
        parents = edges >> 8
        level_nodes = np.arange(len(edges))
        states, counts, scores = states[parents], counts[parents], scores[parents]
        active = states > 0
        active[:, 0] = True
        states[active] = model.step(states[active], edges[active.nonzero()[0]] & 0xFF)
        candidate_scores = scores + model.scores[states]
        best = candidate_scores.argmax(axis=1)
        active_width = np.flatnonzero(states.any(axis=0))[-1] + 1
        scores = np.column_stack(
            [candidate_scores[level_nodes, best], scores[:, :active_width]]
        )
        counts = np.column_stack(
            [counts[level_nodes, best] + 1, counts[:, :active_width]]
        )
        states = np.column_stack([np.zeros_like(level_nodes), states[:, :active_width]])

        depth += 1
        finished = lengths[pending] == depth
        terminal_counts[pending[finished]] = counts[nodes[finished], 0]
        terminal_scores[pending[finished]] = scores[nodes[finished], 0]
        pending = pending[~finished]
        nodes = nodes[~finished]
    for pretoken, node in zip(pending, nodes):
        active = [0, *np.flatnonzero(states[node])]
        paths = list(
            zip(*(matrix[node, active].tolist() for matrix in (states, counts, scores)))
        )
        tail = data[offsets[pretoken] + depth : offsets[pretoken + 1]].tobytes()
        terminal_counts[pretoken], terminal_scores[pretoken] = model.finish(paths, tail)
    return terminal_counts, terminal_scores


def _count_batch_tokens(
    batches: Iterable[pa.RecordBatch], model: UnigramModel
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
        pretokens = split_texts(batch["text"], lambda data: data == ord(" "))
        counts, scores = segment(pretokens.distinct, model)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_pretokens": np.diff(pretokens.bounds),
                "n_tokens": pretokens.totals(counts),
                "log_probability": pretokens.totals(scores),
            }
        )
