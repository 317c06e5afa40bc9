"""Parse polled JSON responses, substituting a fallback crew for invalid responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import nested_literal, all_not_null

# Parse array elements as strings so that one malformed element doesn't null the whole array.
RESPONSE_SCHEMA = "struct<number: bigint, people: array<string>>"
PERSON_SCHEMA = "struct<name: variant, craft: variant>"
PEOPLE_SCHEMA = "array<struct<name: string, craft: string>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Placeholders, in order: name, craft, greeting.
MESSAGE_TEMPLATE = "%s is currently in space flying on the %s! %s"
DEFAULT_GREETING = "Hello! :)"

FALLBACK_CREW = tuple(
    (f"Crew {number}", "Alpha" if number <= 9 else "Beta") for number in range(1, 13)
)
"""Default (name, craft) pairs substituted for an invalid response."""


def parse_responses(
    documents: DataFrame, stand_ins: Sequence[tuple[str, str]] = FALLBACK_CREW
) -> DataFrame:
    """Parse ``reported_number`` and ``people`` from each document.

    A response is valid if its HTTP status is below 400 and its payload is a JSON object with an integer
    "number" and an array "people". Invalid responses fall back to ``stand_ins`` and have ``is_fallback`` set.
    """
    # from_json ignores trailing content, so wrap the payload in an array and append a sentinel that it can't
    # spoof: its own hash. The sentinel is the second element only if the payload is exactly one JSON value.
    sentinel = F.xxhash64("payload")
    wrapped_payload = F.concat(
        F.lit("["),
        "payload",
        F.lit(', {"number": '),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    is_single_value = (F.size("enclosed") == 2) & (
        F.get("enclosed", 1).number == sentinel
    )
    responses = documents.withColumn(
        "enclosed",
        F.from_json(wrapped_payload, f"array<{RESPONSE_SCHEMA}>", STRICT_JSON_OPTIONS),
    ).withColumn(
        "reply",
        F.when((F.col("http_status") < 400) & is_single_value, F.get("enclosed", 0)),
    )
    is_valid = all_not_null("reply.number", "reply.people")
    # Only variant parsing distinguishes an object from a JSON-encoded string, but it rejects duplicate keys.
    elements = F.coalesce(
        F.try_variant_get(F.try_parse_json("payload"), "$.people", "array<variant>"),
        F.transform(
            "reply.people",
            lambda person_json: F.to_variant_object(
                F.from_json(person_json, PERSON_SCHEMA)
            ),
        ),
    )
    parsed_people = F.transform(
        elements, lambda person: F.struct(_text(person, "name"), _text(person, "craft"))
    )
    fallback_people = nested_literal(
        [{"name": name, "craft": craft} for name, craft in stand_ins], PEOPLE_SCHEMA
    )
    return responses.select(
        "document_id",
        "fetched_at",
        (~is_valid).alias("is_fallback"),
        F.when(is_valid, F.col("reply.number"))
        .otherwise(len(stand_ins))
        .alias("reported_number"),
        F.when(is_valid, parsed_people).otherwise(fallback_people).alias("people"),
    )


def _text(element: Column, field: str) -> Column:
    value = F.try_variant_get(element, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")).alias(
        field
    )


def messages(responses: DataFrame, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """Build one message per person in each parsed response. The message is null if name or craft is missing."""
    # With a non-outer explode, Spark would parse each response again just to filter out empty arrays.
    people = responses.select(
        "*", F.posexplode_outer("people").alias("position", "person")
    ).filter(all_not_null("position"))
    person_cols = ("person.name", "person.craft")
    message = F.when(
        all_not_null(*person_cols),
        F.format_string(MESSAGE_TEMPLATE, *person_cols, F.lit(greeting)),
    )
    return people.select(
        "document_id",
        (F.col("position") + 1).alias("list_position"),
        "reported_number",
        F.col("person.name").alias("person_name"),
        "person.craft",
        message.alias("message"),
        "is_fallback",
    )


def compare_headcounts(responses: DataFrame) -> DataFrame:
    """Compare each parsed response's reported headcount with the size of its ``people`` array."""
    return responses.select(
        "document_id",
        "fetched_at",
        "is_fallback",
        "reported_number",
        F.size("people").alias("listed_people"),
        F.size(F.array_compact(F.array_distinct("people.craft"))).alias("crafts"),
        (F.col("reported_number") == F.size("people")).alias("counts_agree"),
    )
