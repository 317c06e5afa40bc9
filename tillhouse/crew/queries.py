"""Named queries that run the crew jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.crew.replies import (
    DEFAULT_GREETING,
    compare_headcounts,
    messages,
    parse_responses,
)
from tillhouse.sources.folder import read_table


def crew_messages(
    spark: SparkSession, data_dir: str, greeting: str = DEFAULT_GREETING
) -> DataFrame:
    """Return one message per person in each API response, using the fallback crew for invalid responses."""
    return messages(
        parse_responses(read_table(spark, data_dir, "crew_documents")), greeting
    )


def crew_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each API response's reported headcount with the number of people it lists."""
    return compare_headcounts(
        parse_responses(read_table(spark, data_dir, "crew_documents"))
    )
