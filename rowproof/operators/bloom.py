"""A DataFrame-backed Bloom filter that can scale beyond the memory of a single machine.

Each key sets five bits of a single 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), so building takes one aggregation and probing takes one join.
At three keys per word, the false positive rate is about 1 in 500.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from rowproof.operators.skew import join_lookup
from rowproof.operators.tally import generate_constant_rows

KEYS_PER_WORD = 3
BITS_PER_KEY = 5
MIN_WORDS = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter: keys hash to ``word_count`` words, and ``words`` stores only the non-zero ones."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from the non-null values of a column, sized to their count."""
        keys = df.select(key).dropna()
        word_count = max(keys.count() // KEYS_PER_WORD, MIN_WORDS)
        words = keys.groupBy(_word_index(key, word_count).alias("word")).agg(
            bit_or(_bit_mask(key)).alias("bits")
        )
        return cls(words, word_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        word_count = (
            spark.read.schema("word_count BIGINT")
            .json(f"{path}/size")
            .first()
            .word_count
        )
        return cls(
            spark.read.schema("word BIGINT, bits BIGINT").parquet(f"{path}/words"),
            word_count,
        )

    def save(self, path: str) -> None:
        """Write the filter using three bytes per key; Parquet v2 encodes each sorted word index in a few bits."""
        writer = self.words.sortWithinPartitions("word").write.option(
            "parquet.writer.version", "v2"
        )
        writer.mode("overwrite").parquet(f"{path}/words")
        size_df = generate_constant_rows(
            self.words.sparkSession, lit(self.word_count).alias("word_count")
        )
        size_df.write.mode("overwrite").json(f"{path}/size")

    def screen(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``, which is false if the key is definitely absent and true if it might be present."""
        probed = join_lookup(
            df.withColumn("word", _word_index(key, self.word_count)),
            self.words,
            ["word"],
        )
        missing_bits = _bit_mask(key).bitwiseAND(bitwise_not(zeroifnull("bits")))
        return probed.withColumn(
            output_col, col(key).isNotNull() & (missing_bits == 0)
        ).drop("word", "bits")


def _hash_key(key: str, salt: str) -> Column:
    """Hash the key as a string, so the build and probe columns can have different types."""
    return xxhash64(lit(salt), col(key).cast("string"))


def _word_index(key: str, word_count: int) -> Column:
    return pmod(_hash_key(key, "word"), lit(word_count))


def _bit_mask(key: str) -> Column:
    """Return the key's bitmask within its word. Each 6-bit chunk of a second hash selects one bit."""
    key_hash = _hash_key(key, "bits")
    mask = lit(0).cast("long")
    for index in range(BITS_PER_KEY):
        position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return mask
