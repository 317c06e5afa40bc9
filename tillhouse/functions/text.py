"""Column expressions for cleaning and matching manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import sql_text
from tillhouse.functions.columns import all_not_null


def title_case(column: str) -> Column:
    """Trim spaces and capitalise each word, using the same rule as staging."""
    return F.expr(sql_text.title_case(column))


def gender_name(column: str) -> Column:
    """Map a gender code to Female, Male or N/A, using the same rule as staging."""
    return F.expr(sql_text.gender_name(column))


def full_name(
    first: str = "first_name", initial: str = "middle_initial", last: str = "last_name"
) -> Column:
    """Concatenate the name parts, skipping a null initial. Return null if the first or last name is null."""
    return F.when(all_not_null(first, last), F.concat_ws(" ", first, initial, last))


def match_key(column: str) -> Column:
    """Normalise text for matching: trim spaces, lowercase, and convert empty strings to null."""
    return F.lower(F.nullif(F.trim(column), F.lit("")))
