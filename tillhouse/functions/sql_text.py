"""Cleaning rules as Spark SQL strings, since the catalog stores staging views as SQL text.

``tillhouse.functions.text`` exposes the same rules as Column expressions.
"""

import re
from datetime import datetime

# A word starts after ASCII whitespace or one of these delimiters. The apostrophe is not a delimiter.
WHITESPACE = r"\s"
WORD_DELIMITERS = r'!?@"^#$&~_,.:;+-*%/|\[](){}<>'


def string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def title_case(column: str) -> str:
    """Strip outer spaces and capitalise each word: " jean-luc O'BRIEN " gives "Jean-Luc O'brien".

    Spark's ``initcap`` starts words after spaces only, which would give "Jean-luc".
    """
    word_start = string_literal(f"(?<=[{WHITESPACE}{re.escape(WORD_DELIMITERS)}])")
    words = f"split(lower(trim({column})), {word_start})"
    return f"array_join(transform({words}, word -> upper(substr(word, 1, 1)) || substr(word, 2)), '')"


def gender_name(column: str) -> str:
    """Map F and M to Female and Male, ignoring case and padding. Anything else, including null, maps to N/A."""
    return f"CASE upper(trim({column})) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END"


def null_if_future(column: str, as_of: datetime | None = None) -> str:
    """Replace timestamps strictly after ``as_of`` with null. ``as_of`` defaults to the query execution time."""
    cutoff = timestamp_literal(as_of) if as_of else "localtimestamp()"
    return f"IF({column} <= {cutoff}, {column}, NULL)"
