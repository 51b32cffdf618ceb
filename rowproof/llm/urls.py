"""Classify URLs with explicit rules, falling back to logistic regression on character n-grams.

Training and inference use only built-in expressions. Inference is a single projection that runs in
the JVM without a shuffle: the weights are embedded in the plan as a fixed-size array literal.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rowproof.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 1 << 15
INITIAL_STEP_SIZE = 0.4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    weights: Sequence[float]
    bias: float

    def block_probability(self, buckets: Column) -> Column:
        """Predict the block probability from a URL's ``ngram_buckets``, treated as an L2-normalised vector."""

        def sum_weights(weights: Column) -> Column:
            return aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + get(weights, bucket)
            )

        # One string is much faster to send to the JVM than a list of literals, and is constant-folded into an array.
        # If it is not folded, binding the array outside the sum still avoids parsing it for every n-gram.
        weight_array = split(lit(",".join(map(str, self.weights))), ",").cast(
            "ARRAY<DOUBLE>"
        )
        return 1 / (
            1
            + exp(
                -self.bias
                - transform(array(weight_array), sum_weights)[0] * _l2_scale(buckets)
            )
        )


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns. Both are empty if the URL is null or has no ``://``.

    The host runs from ``://`` to the first ``/``, ``?`` or ``#``. The path continues up to a ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return urls.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def ngram_buckets(host: Column | str, path: Column | str) -> Column:
    """Return the distinct hash buckets of the host and path character n-grams, including start and end markers."""

    def hash_ngrams(part: str, text: Column | str, length: int) -> Column:
        padded = concat(lit("^"), lower(text), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), lit(NUM_BUCKETS))
        )

    parts = {"host": host, "path": path}
    return array_distinct(
        concat(
            *[
                hash_ngrams(*part, length)
                for part in parts.items()
                for length in NGRAM_LENGTHS
            ]
        )
    )


@scratch_scope()
def train(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    steps: int = 12,
    penalty: float = 0.02,
) -> UrlModel:
    """Fit logistic regression with an L2 ``penalty`` to rows with a ``url`` and a boolean ``blocked`` label.

    Rows with a null are dropped, and at most ``max_examples`` rows are sampled by URL hash. Each step
    computes the gradient in one aggregation that returns at most one value per bucket. Every weight has
    its own step size, which grows while its gradient keeps the same sign (Rprop), so rare n-grams
    converge as quickly as common ones. With no training examples, the model predicts 0.5 for every URL.
    """
    sampled = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .orderBy(xxhash64("url"), "blocked")
        .limit(max_examples)
    )
    buckets = col("buckets")
    features_df = with_host_and_path(sampled).select(
        "blocked", ngram_buckets("host", "path").alias("buckets")
    )
    examples = materialize(features_df).coalesce(1)

    # The bias is learned as the weight of an extra bucket present in every example.
    parameters = [0] * (NUM_BUCKETS + 1)
    rprop_state = {}
    for _ in range(0 if examples.isEmpty() else steps):
        error = col("blocked").cast("double") - UrlModel(
            parameters[:-1], parameters[-1]
        ).block_probability(buckets)
        gradients_df = (
            examples.select(
                "buckets", error.alias("error"), _l2_scale(buckets).alias("value")
            )
            .withColumn("bucket", explode(array_append(buckets, NUM_BUCKETS)))
            .groupBy("bucket")
            .agg(
                F.sum(
                    col("error")
                    * when(col("bucket") < NUM_BUCKETS, col("value")).otherwise(1)
                )
            )
        )
        for bucket, data_gradient in gradients_df.collect():
            gradient = data_gradient - penalty * parameters[bucket]
            step_size, prev_gradient = rprop_state.get(bucket, (INITIAL_STEP_SIZE, 0))
            if gradient * prev_gradient < 0:
                rprop_state[bucket] = (step_size / 2, 0)
            elif gradient:
                step_size *= 1.2 if prev_gradient else 1
                rprop_state[bucket] = (step_size, gradient)
                parameters[bucket] = round(
                    parameters[bucket] + math.copysign(step_size, gradient), 4
                )
    return UrlModel(parameters[:-1], parameters[-1])


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` per row.

    The matching rule with the longest name takes precedence, with ties broken by list order. If no rule
    matches, ``rule`` is null and the URL is blocked when its probability exceeds 0.5. Rows are classified
    independently, even with null or duplicate ids. A null or malformed URL has an empty host and path.
    """
    host, path = col("host"), col("path")
    decisions = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    decision = coalesce(
        *decisions, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
    scored = (
        with_host_and_path(pages.select("page_id", "url"))
        .withColumns({"decision": decision, "buckets": ngram_buckets(host, path)})
        .withColumn("block_probability", model.block_probability(col("buckets")))
    )
    verdict = coalesce(
        "decision.verdict", when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "decision.rule",
        verdict.alias("verdict"),
        "block_probability",
    )


def _l2_scale(buckets: Column) -> Column:
    """Return the scale factor that normalises a URL's feature vector to unit length."""
    return 1 / sqrt(greatest(size(buckets), lit(1)))
