"""Mixing sources to target weights on a low-discrepancy schedule, with built-in functions only.

Each source's documents are shuffled, once for each epoch, laid end to end and cut into blocks of equally
many words. The sources own consecutive intervals of a line, one unit for each block they supply. Slot
``t`` of the mix goes to the source under the ``t``-th van der Corput point, so that every stretch of the
mix, and not only the whole, has close to the target proportions. A source's ``n``-th slot plays its
``n``-th block.

Sizes count words, and a null text has none. A null source is a source of its own, and sorts last. Rows
equal in id, source and text are one document, even with a null id. Other columns are ignored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.expressions import (
    WORD,
    count_matches,
    text_or_empty,
    join_document_rows,
)
from tillworks.operators.running import (
    slice_by_counter,
    number_rows,
    with_preceding_aggregates,
)
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize, materialize_with_metric

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
BLOCK_WORDS = 2048
# Points find their interval by an equi-join on cells of this many bits.
CELL_BITS = 10


class MixPlan(NamedTuple):
    """A planned mix.

    ``documents`` has each ``document`` with its ``size``, ``source_size`` and its source's ``target``.
    ``pieces`` is the mix itself: ``length`` words of a ``document``, from word ``start``, are played at
    ``offset`` in ``slot``, as part of the source's ``epoch``. Slots rise but have gaps.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Every document with the words ``taken`` from it, repeats counted, and its ``first_slot``."""
        used = self.pieces.groupBy("document").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(used, "document", "left").fillna(0, ["taken"])


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget`` times the corpus among its sources, and schedule it. Reruns agree.

    The sources, in code point order, take the positive ``weights`` in turn, over and over. None gives
    more than ``max_epochs`` times its size; what it lacks is shared again among the others. Each then
    gives exactly its target, rounded to a word.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    measured = docs.select(
        _document_key(), count_matches(text_or_empty(), WORD).alias("size")
    )
    sizes = materialize(measured.distinct()).selectExpr(
        "*", "struct(document.source) AS origin"
    )
    sources = _compute_source_targets(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
        weights,
        budget,
        max_epochs,
    )
    sources = sources.selectExpr(
        "*", "bigint(round(target)) AS quota", f"ceil(quota / {block_words}) AS blocks"
    )
    sources, total_blocks = materialize_with_metric(
        with_preceding_aggregates(
            sources, [], ["rank"], slice_by_counter("rank"), low=(F.sum, "blocks")
        ).fillna(0, ["low"]),
        "sum(blocks)",
    )
    documents = lookup(sizes, sources, "origin", "document")
    pieces = _split_into_blocks(documents, block_words, seed).join(
        _schedule_blocks(sources, total_blocks or 0), ["rank", "block"]
    )
    return MixPlan(
        documents.select("document", "size", "source_size", "target"),
        pieces.select("slot", "offset", "document", "epoch", "start", "length"),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Each document's row, with all its columns, as many times as the mix plays it.

    Texts stay whole: the one document of each source that the mix cuts short counts if half is played.
    """
    plays = (
        mix.usage()
        .filter("size > 0")
        .selectExpr("document", "int(round(taken / size)) AS plays")
    )
    played = join_document_rows(plays.filter("plays > 0"), docs, _document_key())
    return played.selectExpr("row", "explode(sequence(1, plays))").select("row.*")


def van_der_corput(slot: str, bits: int) -> Column:
    """The base-2 point of a slot, times ``2 ** bits``: the slot's low bits in reverse."""
    return F.expr(
        " | ".join(
            f"((({slot} >> {bit}) & 1) << {bits - 1 - bit})" for bit in range(bits)
        )
    )


def _document_key() -> Column:
    return F.expr("struct(doc_id, source, xxhash64(text) AS text_hash) AS document")


def _compute_source_targets(
    sources: DataFrame, weights: Sequence[float], budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``rank`` and ``target``: its weight times a common level, or its limit if less.

    If the sources that fill up first are taken as full, the others would need some level to supply the
    rest. The true level is the highest that any such choice needs.
    """
    ranked, _ = number_rows(sources, [F.asc_nulls_last("origin.source")], "rank")
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    weighed = ranked.withColumns(
        {"weight": weight, "most": F.col("source_size") * max_epochs}
    )
    all_words, all_weight = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    filling = with_preceding_aggregates(
        weighed.selectExpr("*", "most / weight AS full_at"),
        [],
        ["full_at", "rank"],
        full_words=(F.sum, "most"),
        full_weight=(F.sum, "weight"),
    ).fillna(0, ["full_words", "full_weight"])
    needed = (budget * (all_words or 0) - F.col("full_words")) / (
        (all_weight or 0) - F.col("full_weight")
    )
    level = filling.agg(F.max(needed)).first()[0] or 0.0
    return weighed.select(
        "origin",
        "rank",
        "source_size",
        F.least("most", F.col("weight") * level).alias("target"),
    )


def _schedule_blocks(sources: DataFrame, total_blocks: int) -> DataFrame:
    """The ``slot`` of each source's each ``block``.

    The first ``2 ** bits`` points fall on every unit of the line exactly once, so each source gets
    exactly as many slots as it has blocks. Points beyond the last interval are skipped.
    """
    bits = max(total_blocks - 1, 1).bit_length()
    points = (
        sources.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", van_der_corput("slot", bits))
    )
    cells = sources.filter("blocks > 0").selectExpr(
        "rank",
        "low",
        "blocks",
        f"explode(sequence(low >> {CELL_BITS}, (low + blocks - 1) >> {CELL_BITS})) AS cell",
    )
    slots = (
        points.selectExpr("*", f"point >> {CELL_BITS} AS cell")
        .join(materialize(cells), "cell")
        .filter("point >= low AND point < low + blocks")
        .select("rank", "slot")
    )
    return with_preceding_aggregates(
        slots, ["rank"], ["slot"], slice_by_counter("slot"), block=(F.sum, "1L")
    ).fillna(0, ["block"])


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """The pieces of documents in each ``block`` of each source's shuffled stream, up to its quota."""
    plays = documents.filter("size > 0 AND quota > 0").selectExpr(
        "document",
        "rank",
        "size",
        "quota",
        "explode(sequence(0, (quota - 1) div source_size)) AS epoch",
    )
    shuffled = plays.withColumn("draw", F.xxhash64("document", "epoch", F.lit(seed)))
    return (
        with_preceding_aggregates(
            shuffled, ["rank"], ["epoch", "draw", "document"], head=(F.sum, "size")
        )
        .fillna(0, ["head"])
        .filter("head < quota")
        .selectExpr("*", "least(head + size, quota) AS tail")
        .selectExpr(
            "*",
            f"explode(sequence(head div {block_words}, (tail - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(head, block * {block_words}) AS cut")
        .selectExpr(
            "rank",
            "block",
            "document",
            "epoch",
            f"cut % {block_words} AS offset",
            "cut - head AS start",
            f"least(tail, (block + 1) * {block_words}) - cut AS length",
        )
    )
