"""Ingest a stream of text lines into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.sources.item_text import get_invalid_tokens, get_valid_items, parse_tokens
from tritally.storage.store import Commit
from tritally.streaming.job import StreamJob


class ItemIngest(StreamJob):
    """Append valid tokens to the ``items`` table and invalid ones to ``quarantine``, exactly once.

    Each line holds one token, or any number of space-separated tokens if ``packed`` is set.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, packed: bool = False
    ) -> None:
        super().__init__(spark, state_dir, packed=packed)
        self._packed = packed

    def update(self, rows: DataFrame, commit: Commit) -> None:
        # Parse once for both tables. Null out the text of valid tokens to keep the cache small.
        invalid_text = F.when(F.col("item").isNull(), F.col("token"))
        tokens = (
            parse_tokens(rows, self._packed).withColumn("token", invalid_text).persist()
        )
        try:
            commit.append("items", get_valid_items(tokens))
            commit.append("quarantine", get_invalid_tokens(tokens))
        finally:
            tokens.unpersist()

    def items(self) -> DataFrame:
        return self._read("items", "item bigint")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", "token string")

    def _read(self, table: str, value_field: str) -> DataFrame:
        index_field = "token_index int, " if self._packed else ""
        return self.store.read(
            table, f"line_id bigint, batch_id bigint, {index_field}{value_field}"
        )
