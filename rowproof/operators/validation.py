"""Apply a rule suite to any table and derive the valid rows, the failure log and the counts."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from rowproof.errors import RowCountMismatchError, RuleError
from rowproof.functions.ratios import rounded_percent
from rowproof.functions.text import concat_matching_names
from rowproof.operators.rules import Rule
from rowproof.operators.skew import with_group_aggregates
from rowproof.operators.tally import counts_to_dataframe, union_and_sum
from rowproof.sources.scratch import materialize

RULE_COLUMNS = ("rule_id", "rule_name", "dimension")
RECORD_COUNTS = ("total_records", "valid_records", "failed_records")


@dataclass(frozen=True)
class Validation:
    """The result of validating a table. All derived outputs are lazy DataFrames.

    ``flagged`` holds the input columns, one boolean column per rule named after its ``flag``, and
    ``violations``, the number of rules the row fails. ``totals`` caches the ``counts`` of a single
    batch and is populated by ``stored``.
    """

    flagged: DataFrame
    rules: tuple[Rule, ...]
    row_id: str
    batch_by: tuple[str, ...]
    totals: Mapping[str, int] | None = None

    @property
    def flags(self) -> list[str]:
        return [rule.flag for rule in self.rules]

    @property
    def any_failed(self) -> Column:
        return col("violations") > 0

    def stored(self) -> "Validation":
        """Return a materialized copy, so jobs can derive several outputs without recomputing it.

        A single batch is counted during the write, so its summary and metrics need no further scan.
        """
        if self.batch_by:
            return replace(self, flagged=materialize(self.flagged))
        observation = Observation()
        flagged_df = materialize(
            self.flagged.observe(observation, *self._count_columns(sole_causes=True))
        )
        return replace(self, flagged=flagged_df, totals=observation.get)

    def valid_rows(self) -> DataFrame:
        """Return the rows that pass every rule, with the input columns unchanged."""
        return self.flagged.filter(~self.any_failed).drop("violations", *self.flags)

    def failed_rows(self) -> DataFrame:
        """Return each failed row once, with the ids of the rules it fails in ``failed_rules``."""
        failed_df = self.flagged.filter(self.any_failed).withColumn(
            "failed_rules", failed_rule_ids(self.rules)
        )
        return failed_df.drop("violations", *self.flags)

    def failure_log(self, *columns: str | Column) -> DataFrame:
        """Return one row per violation, with the batch, row and rule identifiers followed by ``columns``."""
        failed_rules = array(
            *[
                when(col(rule.flag), struct(*_rule_literals(rule)))
                for rule in self.rules
            ]
        )
        exploded_df = self.flagged.filter(self.any_failed).select(
            "*", inline(failed_rules).alias(*RULE_COLUMNS)
        )
        return exploded_df.filter(col("rule_id").isNotNull()).select(
            *self.batch_by, self.row_id, *RULE_COLUMNS, *columns
        )

    def counts(self, *group_by: str | Column, sole_causes: bool = False) -> DataFrame:
        """Count records, violations and per-rule failures for each batch and group.

        ``sole_causes`` adds a ``sole_flag`` column per rule, counting the rows that fail only that rule.
        """
        if self.totals and not group_by:
            totals_df = counts_to_dataframe(self.flagged.sparkSession, self.totals)
            return (
                totals_df
                if sole_causes
                else totals_df.drop(*[rule.sole_flag for rule in self.rules])
            )
        return self.flagged.groupBy(*self.batch_by, *group_by).agg(
            *self._count_columns(sole_causes)
        )

    def summary(self) -> DataFrame:
        """Return failure counts per batch and rule, including rules with no failures."""
        return unpivot_rule_counts(self.counts(), self.rules, *self.batch_by)

    def metrics(self) -> DataFrame:
        """Return the total, valid and failed record counts and the quality percentage per batch."""
        return self.counts().select(*self.batch_by, *RECORD_COUNTS, data_quality_pct())

    def _count_columns(self, sole_causes: bool) -> list[Column]:
        fails_one = col("violations") == 1
        return [
            count("*").alias("total_records"),
            count_if(~self.any_failed).alias("valid_records"),
            count_if(self.any_failed).alias("failed_records"),
            zeroifnull(F.sum("violations")).alias("violations"),
            *[count_if(flag).alias(flag) for flag in self.flags],
            *[
                count_if(col(rule.flag) & fails_one).alias(rule.sole_flag)
                for rule in self.rules
                if sole_causes
            ],
        ]


def validate(
    df: DataFrame,
    rules: Sequence[Rule],
    row_id: str = "row_num",
    batch_by: Sequence[str] = (),
) -> Validation:
    """Evaluate every rule on every row.

    Rows with equal ``batch_by`` values form one batch. ``row_id`` must be unique within a batch;
    the row with the lowest id counts as the first occurrence of a duplicate key.

    Row-level rules share one projection. Each uniqueness rule adds an aggregation over just its
    key and a salted join against the duplicate keys.
    """
    _require_valid_rules(rules, df.columns)
    flagged_df = df.withColumns(
        {rule.flag: rule.fails() for rule in rules if not rule.compares_rows}
    )
    for rule in rules:
        if rule.compares_rows:
            flagged_df = with_group_aggregates(
                flagged_df,
                [*batch_by, *rule.test.within, rule.field],
                row_id,
                {"_first_holder": F.min(row_id)},
                members=df.filter(rule.test.applies_to(col(rule.field))),
            )
            is_duplicate = coalesce(col("_first_holder") < col(row_id), lit(False))
            flagged_df = flagged_df.withColumn(rule.flag, is_duplicate).drop(
                "_first_holder"
            )
    return Validation(
        flagged_df.withColumn("violations", sum_rule_failures(rules)),
        tuple(rules),
        row_id,
        tuple(batch_by),
    )


def count_failures(
    df: DataFrame, rules: Sequence[Rule], batch_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_records`` and per-rule failure counts per batch, without identifying failed rows.

    A key that occurs n times contributes n - 1 failures, so no row id or join is needed, and only
    the keys of the uniqueness rules are shuffled.
    """
    _require_valid_rules(rules, df.columns)
    row_rules = [rule for rule in rules if not rule.compares_rows]
    flagged_df = df.withColumns({rule.flag: rule.fails() for rule in row_rules})
    count_exprs = [count_if(rule.flag).alias(rule.flag) for rule in row_rules]
    count_dfs = [
        flagged_df.groupBy(*batch_by).agg(
            count("*").alias("total_records"), *count_exprs
        )
    ]
    for rule in rules:
        if rule.compares_rows:
            eligible_df = df.filter(rule.test.applies_to(col(rule.field)))
            key_counts_df = eligible_df.groupBy(
                *batch_by, *rule.test.within, rule.field
            ).agg(count("*").alias("_holders"))
            count_dfs.append(
                key_counts_df.select(*batch_by, (col("_holders") - 1).alias(rule.flag))
            )
    return union_and_sum(count_dfs, batch_by)


def unpivot_rule_counts(
    counts_df: DataFrame, rules: Sequence[Rule], *id_columns: str
) -> DataFrame:
    """Unpivot per-rule failure counts into one row per rule, keeping ``id_columns``."""
    return counts_df.select(
        *id_columns, explode_rules(rules, failed_count=lambda rule: col(rule.flag))
    )


def reconcile_record_counts(
    source: DataFrame | int,
    valid_df: DataFrame,
    log_df: DataFrame,
    row_id: str = "row_num",
    batch_by: Sequence[str] = (),
) -> DataFrame:
    """Count records per batch independently in the input, the valid output and the failure log.

    For a single batch that was counted during ingestion, ``source`` may be that count.
    """

    def count_records(df_or_count: DataFrame | int, name: str) -> DataFrame:
        if isinstance(df_or_count, int):
            return counts_to_dataframe(valid_df.sparkSession, {name: df_or_count})
        return df_or_count.groupBy(*batch_by).agg(count("*").alias(name))

    tables = (source, valid_df, log_df.select(*batch_by, row_id).distinct())
    return union_and_sum(map(count_records, tables, RECORD_COUNTS), batch_by)


def require_counts_reconciled(
    source: DataFrame | int,
    valid_df: DataFrame,
    log_df: DataFrame,
    row_id: str = "row_num",
) -> dict[str, int]:
    """Return the three record counts, raising unless valid and distinct failed rows sum to the input count."""
    counts = reconcile_record_counts(source, valid_df, log_df, row_id).first()
    if counts.total_records != counts.valid_records + counts.failed_records:
        raise RowCountMismatchError(
            f"{counts.total_records} rows came in, but {counts.valid_records} valid "
            f"and {counts.failed_records} failed rows were written"
        )
    return counts.asDict()


def data_quality_pct() -> Column:
    """Return the percentage of valid records, rounded to one decimal, or null for an empty batch."""
    return rounded_percent(col("valid_records"), col("total_records")).alias(
        "data_quality_pct"
    )


def sum_rule_failures(rules: Sequence[Rule]) -> Column:
    """Sum the per-rule columns to get the violation count, for either flagged rows or aggregated counts."""
    terms = [f"bigint(`{rule.flag}`)" for rule in rules] or ["0L"]
    # Sum in chunks to keep the expression tree shallow, even with many rules.
    while len(terms) > 1:
        terms = [f"({' + '.join(chunk)})" for chunk in batched(terms, 16)]
    return expr(terms[0])


def failed_rule_ids(rules: Sequence[Rule]) -> Column:
    """Return a flagged row's failed rule ids as a comma-separated string, in ascending order."""
    return concat_matching_names(
        {
            rule.rule_id: col(rule.flag)
            for rule in sorted(rules, key=lambda rule: rule.rule_id)
        }
    )


def most_failed_rule_id(rules: Sequence[Rule]) -> Column:
    """Return the id of the rule with the most failures in aggregated counts, breaking ties by lowest id."""
    sort_keys = [
        struct((-col(rule.flag)).alias("rank"), lit(rule.rule_id).alias("id"))
        for rule in rules
    ]
    return array_min(array(*sort_keys))["id"]


def explode_rules(rules: Sequence[Rule], **metrics: Callable[[Rule], Column]) -> Column:
    """Generate one row per rule with its id, name, dimension and ``metrics``, which may be aggregates."""
    structs = [
        struct(
            *_rule_literals(rule),
            *[metric(rule).alias(name) for name, metric in metrics.items()],
        )
        for rule in rules
    ]
    return inline(array(*structs)).alias(*RULE_COLUMNS, *metrics)


def by_rule(rules: Sequence[Rule], value_fn: Callable[[Rule], Column]) -> Column:
    """Select ``value_fn(rule)`` for the rule matching each failure log entry's ``rule_id``."""
    return coalesce(
        *[when(col("rule_id") == rule.rule_id, value_fn(rule)) for rule in rules]
    )


def failed_value(rules: Sequence[Rule]) -> Column:
    """Return the value of the field tested by each failure log entry's rule, cast to string."""
    return by_rule(rules, lambda rule: col(rule.field).cast("string")).alias(
        "bad_value"
    )


def _rule_literals(rule: Rule) -> list[Column]:
    return [lit(rule.rule_id), lit(rule.name), lit(rule.dimension)]


def _require_valid_rules(rules: Sequence[Rule], columns: Sequence[str]) -> None:
    if not rules:
        raise RuleError("The suite has no rules")
    if reserved := [name for name in (*RULE_COLUMNS, "violations") if name in columns]:
        raise RuleError(
            f"Rename the column {reserved[0]!r} first; validation adds one of that name"
        )
    name_counts = Counter([*(rule.flag for rule in rules), *columns])
    for rule in rules:
        if rule.field not in columns:
            raise RuleError(
                f"Rule {rule.rule_id} tests the unknown field {rule.field!r}"
            )
        if name_counts[rule.flag] > 1:
            raise RuleError(
                f"Rule {rule.rule_id} shares the name {rule.flag!r} with another rule or a column"
            )
