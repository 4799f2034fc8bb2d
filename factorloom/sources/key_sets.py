"""Semi joins and anti joins of a large table against a set of keys, without shuffling the whole table.

Small key sets are broadcast directly. For larger sets, a size-bounded Bloom filter is broadcast instead, and only rows
that pass it are shuffled for an exact join. A saturated filter gives more false positives, but never changes a result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from factorloom.partitioning import get_group_limit, disable_broadcast

_BROADCAST_KEYS = 20_000
_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


@dataclass(frozen=True)
class KeySet:
    """Join keys matched with null-safe equality. ``keys`` has at most ``count`` rows and may contain duplicates."""

    keys: DataFrame
    count: int

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (left semi join)."""
        return self._join(self.split(df)[0], "left_semi")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Like ``keep``, but never shuffles ``df``. The result may include deterministic false positives."""
        return self.keep(df) if self._is_small() else self.split(df)[0]

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (left anti join). ``df`` may be scanned twice."""
        candidates, unmatched = self.split(df)
        return self.remove_by_join(candidates).union(unmatched)

    def remove_by_join(self, df: DataFrame) -> DataFrame:
        """Like ``remove``, for prefiltered input: ``df`` is scanned once, but may be shuffled in full."""
        return self._join(df, "left_anti")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not."""
        if self._is_small():
            return df, df.limit(0)
        num_words = min(_MAX_WORDS, self.count // _KEYS_PER_WORD + 1)
        key_hash = f"xxhash64({', '.join(self.keys.columns)})"
        word_idx = f"pmod(shiftright({key_hash}, 18), {num_words})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        # Cast the keys to the input's types, because equal numbers of different types hash differently.
        cast_keys = self.keys.select(
            *(
                col(c).try_cast(df.schema[c].dataType).alias(c)
                for c in self.keys.columns
            )
        )
        bloom = broadcast(
            cast_keys.groupBy(expr(f"{word_idx} AS _word")).agg(
                expr(f"bit_or({mask}) AS _bits")
            )
        )
        might_contain = expr(f"_word = {word_idx} AND (_bits | {mask}) = _bits")
        return df.join(bloom, might_contain, "left_semi"), df.join(
            bloom, might_contain, "left_anti"
        )

    def _is_small(self) -> bool:
        return self.count <= min(
            _BROADCAST_KEYS, get_group_limit(self.keys.sparkSession)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = self.keys.toDF(*(f"_key_{name}" for name in self.keys.columns))
        join_condition = expr(
            " AND ".join(f"{name} <=> _key_{name}" for name in self.keys.columns)
        )
        return df.join(
            broadcast(keys) if self._is_small() else disable_broadcast(keys),
            join_condition,
            how,
        )
