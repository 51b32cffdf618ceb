"""Exact-size random sampling that is independent of input ordering and partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowproof.functions.draws import RowRandomGenerator
from rowproof.operators.ordered import with_running_aggregates


def sample_exact(
    df: DataFrame, sample_size: int, total: int, draws: RowRandomGenerator
) -> DataFrame:
    """Sample ``sample_size`` of the ``total`` rows without replacement, adding the 0-based draw order as ``place``.

    Selects the rows with the smallest random sort keys. Only rows below a conservative threshold are ranked, as
    in Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013). The threshold is raised if too few
    rows qualify, e.g. when ``total`` is overestimated. Returns all rows if there are fewer than ``sample_size``.
    """
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(total, 1)
    while (
        fraction < 1
        and df.filter(draws.chance("sample", fraction)).count() < sample_size
    ):
        fraction *= 2
    candidates = df.filter(draws.chance("sample", fraction)).withColumn(
        "_ticket", draws.ticket("sample")
    )
    ranked = with_running_aggregates(candidates, ["_ticket"], sums={"place": lit(1)})
    return ranked.filter(col("place") < sample_size).drop("_ticket")
