"""Unsupervised record linkage: find duplicate orders despite typos and missing values.

Uses the model from Fellegi and Sunter, "A Theory for Record Linkage" (1969), fitted by expectation
maximisation (EM). It normally requires selecting candidate pairs. This implementation accounts for
all pairs while materializing only a few:

* n records that agree on a set of fields form n(n-1)/2 pairs, so one aggregation per field set
  counts the agreement patterns of *all* pairs.
* The match weight of an agreement depends only on the fields and their value frequencies. These are
  constant within a group, so the link decision applies to the whole group.
* Two values are a *near match* if deleting at most one character from each makes them equal. Small
  groups are compared pairwise. Large groups are indexed by these deletion variants, so near matches
  share a grouping key. Both strategies produce the same clusters.

Formatting is normalised before comparison. At least two fields must match exactly; the remaining
fields contribute additional evidence, and missing values contribute none.

Large batches are shuffled in slices to limit disk usage to a small multiple of the input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from math import ceil, prod

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_overlap,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    getbit,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    log10,
    log2,
    sequence,
    struct,
    substr,
    transform,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from rowproof.functions.text import ascii_upper
from rowproof.operators.components import assign_clusters
from rowproof.operators.skew import find_hot_keys, join_lookup, with_group_aggregates
from rowproof.operators.tally import stack
from rowproof.orders import (
    STANDARD_POLICY,
    OrderPolicy,
    order_number,
    with_typed_values,
)
from rowproof.repairs import normalize_fields
from rowproof.sources.scratch import (
    materialize,
    materialized,
    scratch_folder,
    scratch_scope,
    materialize_in_slices,
)

FIELDS = ("order_id", "customer_id", "order_date", "amount")
# A pattern is a set of fields, encoded as a bitmask with one bit per field.
PATTERNS = list(range(2 ** len(FIELDS)))
HAS_FIELD = (np.array(PATTERNS)[:, None] >> np.arange(len(FIELDS))) & 1 == 1

# Longer values are assumed to be pasted rather than mistyped, and are excluded from near matching.
LONGEST_TYPED_VALUE = 32
EM_STEPS = 500

# Performance tuning: these control how work is partitioned and never affect the results.
LARGEST_PAIRED_GROUP = 64
ROWS_PER_SLICE = 1_000_000
SLICES_PER_BATCH = 3
VALUES_PER_TASK = 50_000
LARGEST_UNDIVIDED_DAY = 200_000
MOST_BROADCAST_COUNTS = 1_000_000


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: the prior match probability and per-field agreement rates (m-probabilities)."""

    match_share: float
    agreement: tuple[float, ...]

    @classmethod
    def fit(cls, agreement_counts: list[Row], total: int) -> "MatchModel":
        """Fit the model to the output of ``_count_agreements`` for all ``total`` records."""
        if total < 2:
            return cls(0.0, (0.5,) * len(FIELDS))
        total_pairs = total * (total - 1) / 2
        counts_by_classes = {tuple(row.classes): row for row in agreement_counts}
        exact_counts = {
            classes: row.pairs for classes, row in counts_by_classes.items()
        }
        for field in range(len(FIELDS)):
            for classes in (
                classes for classes in exact_counts if classes[field] is not None
            ):
                exact_counts[
                    (*classes[:field], None, *classes[field + 1 :])
                ] -= exact_counts[classes]

        def get_u_probability(field: int, freq_class: int | None) -> float:
            """Return the probability that another record shares a value of this class, or 1 if the field differs."""
            marginal = counts_by_classes[
                tuple(freq_class if i == field else None for i in range(len(FIELDS)))
            ]
            return marginal.pairs / total_pairs * total / marginal.records

        agrees = np.array(
            [
                [freq_class is not None for freq_class in classes]
                for classes in exact_counts
            ]
        )
        u_probabilities = np.array(
            [
                prod(get_u_probability(*entry) for entry in enumerate(classes))
                for classes in exact_counts
            ]
        )
        pair_counts = np.array(list(exact_counts.values()))
        # Cap n duplicates at n - 1 matches so that a single repeatedly resent order cannot dominate the fit.
        max_matches = np.minimum(
            pair_counts,
            [row.records - row.groups for row in counts_by_classes.values()],
        )
        matches = np.where(agrees.sum(axis=1) >= len(FIELDS) - 1, max_matches, 0.0)
        for _ in range(EM_STEPS):
            prior = matches.sum() / total_pairs
            agreement = (matches @ agrees + 0.5) / (matches.sum() + 1)
            joint_probability = prior * np.where(agrees, agreement, 1 - agreement).prod(
                axis=1
            )
            matches = np.minimum(
                pair_counts * joint_probability / (joint_probability + u_probabilities),
                max_matches,
            )
        return cls(float(prior), tuple(agreement.tolist()))

    def probability(self, pattern: Column, u_probability: Column) -> Column:
        """Return the posterior match probability, given an agreement pattern and its probability of occurring by chance."""
        rates = np.array(self.agreement)
        joint_probability = lit(
            (
                self.match_share * np.where(HAS_FIELD, rates, 1 - rates).prod(axis=1)
            ).tolist()
        )[pattern]
        return joint_probability / (joint_probability + u_probability)


@materialized
def match_records(
    orders: DataFrame,
    policy: OrderPolicy = STANDARD_POLICY,
    threshold: float = 0.9,
    slip_share: float = 0.5,
) -> DataFrame:
    """Return the records in duplicate-order clusters, each with the evidence for its highest-probability link.

    ``matched_on`` lists the matching fields, with near matches prefixed by ``~``. ``slip_share`` is the
    assumed fraction of field mismatches between true duplicates that are single-character typos.
    """
    links = _link_records(orders, policy, threshold, slip_share)
    members = assign_clusters(links.select("row_num", "first"))
    best_links = links.groupBy("row_num").agg(F.max("link").alias("link"))
    return members.join(best_links, "row_num").select(*members.columns, "link.*")


@materialized
def _link_records(
    orders: DataFrame, policy: OrderPolicy, threshold: float, slip_share: float
) -> DataFrame:
    """Link each record to the ``first`` record of each of its match groups, keeping the best link per pair."""
    total = orders.count()
    records = _with_value_counts(_normalise_fields(orders, policy), total)
    # Each near-matching field scales the u-probability by its near-match rate in non-matches relative to matches.
    discounts = np.where(
        HAS_FIELD, _estimate_chance_near_match_rates(records, total) / slip_share, 1
    ).prod(axis=1)
    grouped = _explode_agreement_patterns(records, total)
    model = MatchModel.fit(_count_agreements(records, grouped, total).collect(), total)

    pattern = col("pattern")
    near_mask = col("near")
    u_probability = prod(
        coalesce(col(f"{field}_others") / max(total - 1, 1), lit(1.0))
        for field in FIELDS
    )
    min_discounts = [
        float(min(discounts[mask] for mask in PATTERNS if not mask & exact_mask))
        for exact_mask in PATTERNS
    ]
    is_match = model.probability(pattern, u_probability) >= threshold
    may_match = (
        model.probability(pattern, u_probability * lit(min_discounts)[pattern])
        >= threshold
    )
    candidates = grouped.filter(may_match & ~is_match)
    is_small_group = col("size") <= LARGEST_PAIRED_GROUP

    def score_matches(df: DataFrame, allowed_near_mask: Column) -> DataFrame:
        """Emit a scored row for each ``near`` subset of ``allowed_near_mask`` that meets the match threshold."""
        probability = model.probability(
            pattern, u_probability * lit(discounts.tolist())[near_mask]
        )
        labels = [
            when(_has_field("near", field), f"~{field}").when(
                _has_field("pattern", field), field
            )
            for field in FIELDS
        ]
        link = struct(
            probability.alias("match_probability"),
            concat_ws(",", *labels).alias("matched_on"),
        )
        exploded = df.withColumn("near", explode(lit(PATTERNS))).filter(
            near_mask.bitwiseAND(allowed_near_mask) == near_mask
        )
        return exploded.filter(probability >= threshold).withColumn("link", link)

    match_dfs = [
        score_matches(grouped.filter(is_match), lit(0)),
        score_matches(
            _match_near_fields_pairwise(candidates.filter(is_small_group), total),
            col("near_fields"),
        ),
        _match_near_fields_by_index(
            score_matches(candidates.filter(~is_small_group), bitwise_not(pattern)),
            total,
        ),
    ]
    links = stack(df.select("row_num", "first", "link") for df in match_dfs)
    return links.groupBy("row_num", "first").agg(F.max("link").alias("link"))


def _normalise_fields(orders: DataFrame, policy: OrderPolicy) -> DataFrame:
    """Return each field as text for near matching and as a canonical numeric key for exact matching."""
    repaired = orders.withColumns(normalize_fields(policy)).withColumn(
        "customer_id", ascii_upper(col("customer_id"))
    )
    text_cols = {
        f"{field}_typed": when(length(field) <= LONGEST_TYPED_VALUE, col(field))
        for field in FIELDS
    }
    return with_typed_values(repaired.withColumns(text_cols)).select(
        "row_num",
        *text_cols,
        when(policy.id_is_well_formed(), order_number()).alias("order_id"),
        when(isnotnull("customer_id"), xxhash64("customer_id")).alias("customer_id"),
        unix_date("order_date").alias("order_date"),
        F.round("amount", 2).alias("amount"),
    )


def _count_shuffle_slices(shuffle_rows: int, total: int) -> int:
    """Return the number of slices needed to shuffle about ``shuffle_rows`` rows for a batch of ``total`` records."""
    return max(
        ceil(shuffle_rows / max(ceil(total / SLICES_PER_BATCH), ROWS_PER_SLICE)), 1
    )


def _with_value_counts(normalised: DataFrame, total: int) -> DataFrame:
    """Add a per-field count of other records with the same value, or null if there are none."""
    output_dir = scratch_folder(normalised.sparkSession, "table")
    with scratch_scope():
        records, lookups = materialize(normalised), {}
        for field in FIELDS:
            count_col = f"{field}_others"
            counts = (
                records.filter(isnotnull(field))
                .groupBy(field)
                .agg((F.count("*") - 1).alias(count_col))
            )
            counts = materialize(counts.filter(col(count_col) > 0))
            # Force a sort-merge join: counts compress so well that the planner would broadcast millions of rows.
            if counts.count() > MOST_BROADCAST_COUNTS:
                counts = counts.hint("merge")
            lookups[field] = counts, find_hot_keys(records, [field])

        def join_counts(slice_filter: Column) -> DataFrame:
            df = records.filter(slice_filter)
            for field, (counts, hot_keys) in lookups.items():
                df = join_lookup(df, counts, [field], hot=hot_keys)
            return df

        return materialize_in_slices(
            join_counts,
            ["row_num"],
            _count_shuffle_slices(2 * total, total),
            output_dir,
        )


def _has_field(pattern: str, field: str) -> Column:
    return getbit(pattern, lit(FIELDS.index(field))) == 1


def _build_field_bitmask(conditions: Sequence[Column]) -> Column:
    """Return a bitmask of the fields whose condition is true."""
    return sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )


@materialized
def _explode_agreement_patterns(records: DataFrame, total: int) -> DataFrame:
    """Emit one row per record and ``pattern`` of two or more fields on which it agrees with another record."""
    shared_mask = _build_field_bitmask(
        [isnotnull(f"{field}_others") for field in FIELDS]
    )
    mask_counts = records.groupBy(shared_mask).count().collect()
    pattern_dfs = []
    for pattern in (pattern for pattern in PATTERNS if pattern.bit_count() >= 2):
        candidate_count = sum(
            count for mask, count in mask_counts if mask & pattern == pattern
        )
        groups = _group_matching_records(
            records,
            [*compress(FIELDS, HAS_FIELD[pattern])],
            _count_shuffle_slices(candidate_count, total),
        )
        pattern_dfs.append(groups.withColumn("pattern", lit(pattern)))
    return stack(pattern_dfs)


def _group_matching_records(
    records: DataFrame, fields: Sequence[str], num_slices: int
) -> DataFrame:
    """Return records that match another on ``fields``, with their group's ``first`` row number and ``size``.

    Each row retains the value counts for ``fields`` and the text of the remaining fields.
    """
    count_cols = [f"{field}_others" for field in fields]
    text_cols = [f"{field}_typed" for field in FIELDS if field not in fields]
    candidates = records.dropna(subset=count_cols).select(
        "row_num", *fields, *count_cols, *text_cols
    )
    # Put the date last: sorting is only fast when the leading key has high cardinality.
    keys = sorted(fields, key=lambda field: field == "order_date")
    aggregates = {"first": F.min("row_num"), "size": F.count("*")}

    def group_slice(slice_filter: Column) -> DataFrame:
        return with_group_aggregates(
            candidates.filter(slice_filter), keys, "row_num", aggregates, how="inner"
        ).drop(*keys)

    return materialize_in_slices(
        group_slice, keys, num_slices, scratch_folder(records.sparkSession, "table")
    )


def _count_agreements(records: DataFrame, grouped: DataFrame, total: int) -> DataFrame:
    """For each ``classes`` value, count the groups, records and pairs that agree on at least its non-null fields.

    ``classes`` holds the frequency class of each field's value, defined as the bit length of its count.
    No records are excluded: placeholders and list prices simply fall into classes with a low match weight.
    """
    count_cols = [f"{field}_others" for field in FIELDS]
    size = col("size")
    baseline_df = records.select(lit(total).alias("size"))
    single_field_dfs = [
        records.filter(isnotnull(name)).select(name, (col(name) + 1).alias("size"))
        for name in count_cols
    ]
    freq_classes = [
        (floor(log2(name)) + 1).alias(field) for field, name in zip(FIELDS, count_cols)
    ]
    size_counts = (
        stack([baseline_df, *single_field_dfs, grouped.select(*count_cols, size)])
        .groupBy(*freq_classes, size)
        .count()
    )
    return size_counts.groupBy(array(*FIELDS).alias("classes")).agg(
        F.sum(expr("count DIV size")).alias("groups"),
        F.sum("count").alias("records"),
        F.sum(col("count") / 2 * (size - 1)).alias("pairs"),
    )


def _delete_char_at(text: Column, place: Column) -> Column:
    """Delete the character at the 1-based position ``place``. Position 0 leaves the text unchanged."""
    return concat(substr(text, lit(1), place - 1), substr(text, place + 1))


def _hash_deletion_variants(text: Column) -> Column:
    """Return the distinct hashes of the text and its single-character deletions, or null for null input."""
    positions = sequence(lit(0), length(text))
    return array_distinct(
        transform(positions, lambda place: xxhash64(_delete_char_at(text, place)))
    )


def _match_near_fields_pairwise(members: DataFrame, total: int) -> DataFrame:
    """Self-join each group and emit both records of every pair with ``near_fields``, linked to the pair's ``first``."""
    group_keys = ["first", "pattern"]
    text_cols = [f"{field}_typed" for field in FIELDS]
    text_pairs = [(col(name), col(f"earlier_{name}")) for name in text_cols]
    # Near matches have an edit distance of at most 2, so run that cheaper check first.
    near_fields = _build_field_bitmask(
        [
            (levenshtein(left, right, 2) >= 0)
            & arrays_overlap(
                _hash_deletion_variants(left), _hash_deletion_variants(right)
            )
            for left, right in text_pairs
        ]
    )

    def compare_pairs(slice_filter: Column) -> DataFrame:
        later = members.filter(slice_filter)
        earlier = later.select(
            *group_keys,
            *[col(name).alias(f"earlier_{name}") for name in ("row_num", *text_cols)],
        )
        pairs = later.join(earlier.hint("merge"), group_keys).filter(
            col("earlier_row_num") < col("row_num")
        )
        return pairs.filter(near_fields != 0).select(
            explode(array("row_num", "earlier_row_num")).alias("row_num"),
            col("earlier_row_num").alias("first"),
            "pattern",
            near_fields.alias("near_fields"),
            *[f"{field}_others" for field in FIELDS],
        )

    num_slices = _count_shuffle_slices(2 * members.count(), total)
    return materialize_in_slices(
        compare_pairs,
        group_keys,
        num_slices,
        scratch_folder(members.sparkSession, "table"),
    )


def _match_near_fields_by_index(members: DataFrame, total: int) -> DataFrame:
    """Link group members that share a deletion variant in every ``near`` field to the ``first`` such record.

    Records with identical text are deduplicated before indexing. There are at most two near fields, and
    variants of the second are generated only for variants of the first that several records share.
    """
    texts = array_compact(
        array(
            *[
                when(_has_field("near", field), col(f"{field}_typed"))
                for field in FIELDS
            ]
        )
    )
    members = members.filter(array_size(texts) == bit_count("near")).withColumnRenamed(
        "first", "group"
    )
    group_keys = ["group", "pattern", "near"]
    aggregates = {"first": F.min("row_num")}
    value_cols = [
        get(texts, 0).alias("one"),
        coalesce(get(texts, 1), lit("")).alias("two"),
    ]
    members = materialize(members.select("row_num", "link", *group_keys, *value_cols))

    def match_by_variants(slice_filter: Column) -> DataFrame:
        exact_groups = materialize(
            with_group_aggregates(
                members.filter(slice_filter),
                [*group_keys, "one", "two"],
                "row_num",
                aggregates,
            )
        )
        df = exact_groups.filter(coalesce("first", "row_num") == col("row_num"))
        keys = group_keys
        for col_name in ("one", "two"):
            df = df.drop("first").withColumn(
                col_name, explode(_hash_deletion_variants(col(col_name)))
            )
            keys = [col_name, *keys]
            # The planner's size estimate ignores the explode, so it would broadcast the variants without this hint.
            df = materialize(
                with_group_aggregates(
                    df.hint("merge"), keys, "row_num", aggregates, how="inner"
                )
            )
        link_dfs = (exact_groups.filter(isnotnull("first")), df)
        return stack(
            link_df.select("row_num", "first", "link") for link_df in link_dfs
        ).distinct()

    # Groups in large batches share more deletion variants, so use smaller slices than in other steps.
    num_slices = _count_shuffle_slices(5 * members.count(), total // 4)
    return materialize_in_slices(
        match_by_variants,
        group_keys,
        num_slices,
        scratch_folder(members.sparkSession, "table"),
    )


def _estimate_chance_near_match_rates(records: DataFrame, total: int) -> np.ndarray:
    """Estimate each field's near-match rate among pairs with different values.

    IDs are sequential, so near matches are far more common among orders from the same date.
    To keep the estimate conservative, all fields except the date are compared within each date.
    """
    num_partitions = max(
        ceil(total / VALUES_PER_TASK),
        records.sparkSession.sparkContext.defaultParallelism,
    )
    rates = []
    for field in FIELDS:
        day = lit(None).cast("int") if field == "order_date" else col("order_date")
        max_day_rows = when(day.isNull(), total).otherwise(
            zeroifnull("order_date_others") + 1
        )
        suffix_length = greatest(
            F.ceil(log10(max_day_rows / LARGEST_UNDIVIDED_DAY)), lit(0)
        ).cast("int")
        values = records.select(
            day.alias("day"),
            suffix_length.alias("tail"),
            col(f"{field}_typed").alias("text"),
        )
        rates.append(
            _estimate_near_match_rate(values.filter(isnotnull("text")), num_partitions)
        )
    return np.array(rates)


def _estimate_near_match_rate(values: DataFrame, num_partitions: int) -> float:
    """Estimate the mean number of deletion variants shared by two different ``text`` values on the same ``day``.

    Variants are generated after the shuffle, in the task that counts them. Large days are partitioned
    by the last ``tail`` characters of each variant. Deletions before that suffix leave it unchanged, so
    each value is sent to at most ``tail`` + 1 tasks, each time with a range of deletion positions.
    """
    text = col("text")
    suffix_length = col("tail")
    position = col("place")
    size = col("count").cast("double")
    prefix_length = greatest(length(text) - suffix_length, lit(0))
    partitioned = (
        values.groupBy("day", "tail", "text")
        .count()
        .withColumn("last", explode(sequence(prefix_length, length(text))))
        .withColumn(
            "start", when(col("last") == prefix_length, 0).otherwise(col("last"))
        )
        .withColumn(
            "part",
            F.hash("day", F.right(_delete_char_at(text, col("start")), suffix_length)),
        )
        .repartition(num_partitions, "part")
    )
    # Deleting any character in a run of identical characters yields the same variant, so count it once.
    is_run_end = substr(text, position, lit(1)) != substr(text, position + 1, lit(1))
    variants = partitioned.withColumn(
        "place", explode(sequence("start", "last"))
    ).filter((position == 0) | is_run_end)
    by_variant = variants.groupBy(
        "part", "day", xxhash64(_delete_char_at(text, position))
    ).agg(
        _count_disagreeing_pairs(size).alias("near"),
        F.sum(when(position == 0, size)).alias("count"),
    )
    by_day = by_variant.groupBy("day").agg(
        F.sum("near").alias("near"), _count_disagreeing_pairs(size).alias("differing")
    )
    near_pairs, differing_pairs = (
        zeroifnull(F.sum(name)) for name in ("near", "differing")
    )
    return by_day.agg((near_pairs + 1) / (differing_pairs + 2)).collect()[0][0]


def _count_disagreeing_pairs(size: Column) -> Column:
    """Count ordered pairs of records with different values, given the record count per value."""
    return F.sum(size) * F.sum(size) - F.sum(size * size)
