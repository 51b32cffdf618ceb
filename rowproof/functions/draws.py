"""Deterministic random values.

``rand(seed)`` depends on the partitioning, so a retry on another cluster can give different results.
These values depend only on a hash of the seed, a salt and the row id.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, element_at, lit, pmod, xxhash64

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generates random values for each row. Different salts give independent values."""

    seed: int = DEFAULT_SEED
    row_id: str = "row_num"

    def ticket(self, salt: str) -> Column:
        """Return a uniform random bigint. The hash is one-to-one on bigints, so distinct row ids never collide."""
        return xxhash64(lit(f"{self.seed}/{salt}"), col(self.row_id).cast("long"))

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        if probability >= 1:
            return lit(True)
        return self.ticket(salt) < int(probability * 2**64) - 2**63

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer from ``low`` to ``high``, inclusive."""
        return pmod(self.ticket(salt), lit(high - low + 1)) + low

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Pick one of the values uniformly at random."""
        return element_at(
            lit(list(values)), self.integer(salt, 1, len(values)).cast("int")
        )

    def date_text(self, salt: str, start_date: str, max_offset_days: int) -> Column:
        """Return a random date 0 to ``max_offset_days`` days after ``start_date``, formatted as YYYY-MM-DD."""
        offset = self.integer(salt, 0, max_offset_days).cast("int")
        return date_add(lit(start_date), offset).cast("string")

    def amount_text(self, salt: str, low: int, high: int) -> Column:
        """Return a random amount from ``low`` to ``high``, inclusive, as a string with two decimal places."""
        cents = self.integer(salt, low * 100, high * 100).cast("decimal(14,0)")
        return (cents * lit(0.01).cast("decimal(2,2)")).cast("string")
