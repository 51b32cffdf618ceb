"""Jobs that test the rule suite by injecting defects into synthetic orders or a copy of real ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, zeroifnull

from rowproof.faults.generator import generate_valid_orders
from rowproof.faults.injection import answer_key, inject_defects
from rowproof.faults.scoring import Score, join_answer_key_with_log
from rowproof.functions.draws import DEFAULT_SEED
from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY, OrderPolicy
from rowproof.sources.csv import write_csv_folders
from rowproof.sources.scratch import materialize, store


def seed_dataset(
    spark: SparkSession,
    num_rows: int,
    folder: str,
    seed: int = DEFAULT_SEED,
    policy: OrderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write a synthetic test batch as CSV, and return the corrupted orders with their ``defect_type``.

    Writes ``sound_orders``, ``damaged_orders``, ``answer_key`` and ``defect_counts`` under ``folder``.
    """
    valid_df = generate_valid_orders(spark, num_rows, seed, policy)
    corrupted_df = materialize(
        inject_defects(valid_df, seed=seed).drop("donor_row_num")
    )
    write_csv_folders(
        {
            f"{folder}/sound_orders": valid_df,
            f"{folder}/damaged_orders": corrupted_df.drop("defect_type").orderBy(
                "row_num"
            ),
            f"{folder}/answer_key": answer_key(corrupted_df),
            f"{folder}/defect_counts": count_defects(corrupted_df),
        }
    )
    return corrupted_df


def count_defects(corrupted_df: DataFrame) -> DataFrame:
    """Count the rows injected with each defect type."""
    return (
        answer_key(corrupted_df).groupBy("defect_type").agg(count("*").alias("planted"))
    )


def get_baseline_orders(
    orders: DataFrame, policy: OrderPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the valid orders with a non-null id, so any defect detected later is known to be injected."""
    valid_df = policy.validate(orders).valid_rows().dropna(subset="order_id")
    return materialize(valid_df.select("row_num", *ORDER_FIELDS))


def run_self_test(
    orders: DataFrame,
    folder: str,
    seed: int = DEFAULT_SEED,
    policy: OrderPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Inject every defect type into a batch's valid orders, and report detection results per rule.

    The corrupted copy and its answer key are stored separately, and the rule suite reads only the copy.
    """
    injected_df = materialize(
        inject_defects(get_baseline_orders(orders, policy), seed=seed)
    )
    corrupted_df = store(
        injected_df.select("row_num", *ORDER_FIELDS), f"{folder}/damaged_orders"
    )
    answer_key_df = store(answer_key(injected_df), f"{folder}/answer_key")

    log_df = materialize(policy.validate(corrupted_df).failure_log("violations"))
    sole_causes_df = log_df.groupBy("rule_id").agg(
        count_if(col("violations") == 1).alias("sole_causes")
    )
    scores_df = (
        Score.of(join_answer_key_with_log(answer_key_df, log_df), policy.rules)
        .by_rule()
        .join(sole_causes_df, "rule_id", "left")
    )
    return scores_df.select(
        "rule_id",
        "rule_name",
        corrupted_df.agg(count("*")).scalar().alias("base_rows"),
        col("expected").alias("planted"),
        "found",
        zeroifnull("sole_causes").alias("escaped_without_rule"),
        "missed",
        "false_alarms",
    )
