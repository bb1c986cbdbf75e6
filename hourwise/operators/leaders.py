"""The top few of each group, beside the total of the whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, first, grouping, row_number

from hourwise.functions.aggregates import sums


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    member: str,
    amounts: Sequence[str],
    order: Sequence[Column],
    places: int,
) -> DataFrame:
    """Sums ``amounts`` per member and keeps each group's first ``places`` members in ``order``.

    Adds ``place``, from 1, and ``group_<amount>``, the sum over all members. The group's total is
    ranked as one more row at the head of its group. A rank limit then trims every task's share
    before the shuffle, which a sum over the whole group would prevent.
    """
    summed = rows.groupingSets([[*group, member], list(group)], *group, member).agg(
        grouping(member).alias("is_total"), *sums(*amounts)
    )
    ranking = Window.partitionBy(*group).orderBy(desc("is_total"), *order)
    return (
        summed.withColumn("place", row_number().over(ranking))
        .filter(col("place") <= places + 1)
        .withColumns(
            {f"group_{amount}": first(amount).over(ranking) for amount in amounts}
        )
        .filter(col("is_total") == 0)
        .withColumn("place", col("place") - 1)
        .drop("is_total")
    )
