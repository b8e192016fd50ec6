"""Partition pruning for streaming state tables partitioned by month."""

from pyspark.sql import DataFrame


def get_month_partitions(
    df: DataFrame, time_column: str, days_before: int = 0, days_after: int = 0
) -> set[str]:
    """Return the month partitions that overlap the given range of days around any row's date.

    Only a few values per distinct date are collected to the driver, regardless of row count.
    """
    first_month, last_month = (
        f"trunc(date_add(day, {offset}), 'month')"
        for offset in (-days_before, days_after)
    )
    days_df = df.selectExpr(f"date({time_column}) AS day").distinct()
    months_df = days_df.selectExpr(
        f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH)) AS month"
    )
    return {month for (month,) in months_df.selectExpr("string(month)").collect()}
