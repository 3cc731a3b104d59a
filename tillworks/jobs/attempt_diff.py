"""Compare two attempts of the client and stock audit using only their output files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillworks import filesystem
from tillworks.sinks.attempts import Attempt
from tillworks.sinks.files import write_csv
from tillworks.sources.files import read_csv

REPORTS = {
    "product_stats": "product_id string, total_bought bigint, total_sold bigint, is_valid boolean",
    "invalid_clients": "invalid_client_id string, order_id string",
}

_COMPARISON_SIDES = ("old", "new")
_VALUE_COLUMNS = ("bought", "sold")


def compare_attempts(spark: SparkSession, audits: str, old: int, new: int) -> DataFrame:
    """Return each report's keys whose row counts or values differ, using null-safe equality.

    ``change`` is 'added', 'removed' or 'changed'. Both attempts must be complete, because a missing
    part file would look like removed rows. All rows are counted in one aggregation to avoid key skew.
    """
    combined_df = None
    for side, attempt_number in zip(_COMPARISON_SIDES, (old, new)):
        attempt = Attempt(spark, audits, attempt_number)
        if not filesystem.is_complete(spark, attempt.folder):
            raise FileNotFoundError(f"{attempt.folder} is not a complete attempt")
        for report, schema in REPORTS.items():
            source_columns = {"report": lit(report), "side": lit(side)}
            report_df = read_csv(spark, attempt.path(report), schema).withColumns(
                source_columns
            )
            combined_df = (
                report_df
                if combined_df is None
                else combined_df.unionByName(report_df, allowMissingColumns=True)
            )

    def pivot_metric(side: str, metric: str) -> Column:
        return F.max(when(col("side") == side, col(f"total_{metric}"))).alias(
            f"{side}_{metric}"
        )

    key_columns = ["report", "product_id", "client_id", "order_id"]
    comparison_df = (
        combined_df.withColumnRenamed("invalid_client_id", "client_id")
        .groupBy(*key_columns)
        .agg(
            *(
                count_if(col("side") == side).alias(f"{side}_lines")
                for side in _COMPARISON_SIDES
            ),
            *(
                pivot_metric(side, metric)
                for metric in _VALUE_COLUMNS
                for side in _COMPARISON_SIDES
            ),
        )
    )
    change_type = when(col("old_lines") == 0, "added").when(
        col("new_lines") == 0, "removed"
    )
    diff_df = comparison_df.filter(
        "NOT (old_lines = new_lines AND old_bought <=> new_bought AND old_sold <=> new_sold)"
    )
    return diff_df.select(
        *key_columns,
        change_type.otherwise("changed").alias("change"),
        *comparison_df.columns[len(key_columns) :],
    )


def run(spark: SparkSession, audits: str, old: int, new: int, output: str) -> None:
    """Write the keys added, removed or changed between two audit attempts as CSV."""
    write_csv(compare_attempts(spark, audits, old, new), output)
