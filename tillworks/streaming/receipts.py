"""Exact stream deduplication using a bitmap of the record ids already seen.

Duplicates can arrive arbitrarily late and late records must not be dropped, so a watermark cannot
bound this state. Offsets and change ids are nearly consecutive, though, so one bit per record is
enough, whereas Spark's built-in deduplication would keep a state row for each.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.store import Store, Table

RECEIPTS = Table(
    "receipts",
    "series int, word bigint, bits bigint",
    key=("series", "word"),
    merge={"bits": "bit_or(bits)"},
)


@dataclass(frozen=True)
class RecordIdSpec:
    """A deduplication key: a ``number`` column, optionally scoped by a ``series`` column."""

    number: str
    series: str | None = None

    def unseen(self, batch_df: DataFrame, store: Store) -> DataFrame:
        """Deduplicate the batch and drop records already marked as seen in the store."""
        series, word, bitmask = self._position()
        receipts_df = store.lookup(
            RECEIPTS, batch_df.selectExpr(f"{series} AS series", f"{word} AS word")
        )
        is_seen = F.expr(
            f"series = {series} AND word = {word} AND bits & {bitmask} != 0"
        )
        key_columns = [self.series, self.number] if self.series else [self.number]
        return batch_df.dropDuplicates(key_columns).join(
            receipts_df, is_seen, "left_anti"
        )

    def receipts(self, batch_df: DataFrame) -> dict[Table, DataFrame]:
        """Build the bitmap updates that mark the batch as seen, to be committed with its other outputs."""
        bits_df = batch_df.selectExpr(*self._position()).toDF("series", "word", "bits")
        return {RECEIPTS: RECEIPTS.merged(bits_df)}

    def _position(self) -> tuple[str, str, str]:
        """Return SQL expressions for a record's series, 64-bit word index, and bitmask within that word."""
        word = f"shiftright({self.number}, 6)"
        bitmask = f"shiftleft(1L, int({self.number} & 63))"
        return self.series or "0", word, bitmask


MESSAGE_ID_SPEC = RecordIdSpec("msg_offset", series="msg_partition")
CHANGE_ID_SPEC = RecordIdSpec("change_id")
