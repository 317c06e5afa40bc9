"""Tests for parsing polled API responses. All responses are synthetic."""

from tests.support import collect_rows, table, collect_values
from tillhouse.crew.replies import compare_headcounts, messages, parse_responses


def documents(spark, *payloads):
    rows = [
        {"document_id": i, "http_status": 200, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return table(spark, "crew_documents", rows)


def test_greeting_and_fallback_crew_are_configurable(spark):
    responses_df = parse_responses(
        documents(spark, "<html>"), stand_ins=[("Bo", "Heron")]
    )
    (message,) = collect_values(messages(responses_df, "It's 100%"), "message")
    assert message == "Bo is currently in space flying on the Heron! It's 100%"
    assert collect_rows(compare_headcounts(responses_df).drop("fetched_at")) == [
        (0, True, 1, 1, 1, True)
    ]


def test_element_with_non_string_name_keeps_position_and_has_null_message(spark):
    payload = r'{"number": 5, "people": [{"name": 7, "craft": "Heron"}, [], {"name": "Zoë", "craft": ""}]}'
    messages_df = messages(parse_responses(documents(spark, payload)))
    assert collect_rows(
        messages_df,
        "list_position",
        "reported_number",
        "person_name",
        "craft",
        "message IS NULL",
    ) == [
        (1, 5, None, "Heron", True),
        (2, 5, None, None, True),
        (3, 5, "Zoë", "", False),
    ]


def test_ignores_duplicate_keys_in_unused_fields(spark):
    payload = '{"number": 1, "people": [{"name": "A", "craft": "X", "note": 1, "note": 2}, {"name": 7}, 3]}'
    messages_df = messages(parse_responses(documents(spark, payload)))
    assert collect_rows(
        messages_df, "list_position", "person_name", "craft", "is_fallback"
    ) == [
        (1, "A", "X", False),
        (2, None, None, False),
        (3, None, None, False),
    ]


def test_rejects_trailing_text_after_json_object(spark):
    payload = '{"number": 1, "people": [{"name": "A", "craft": "X"}]}'
    suffixes = [
        " \n",
        ", null] junk",
        "]",
        ', {"number": 0}]',
        ", null",
        " x",
        ', {"a": [',
        f", {payload}]",
    ]
    responses_df = parse_responses(
        documents(spark, *(payload + suffix for suffix in suffixes))
    )
    assert collect_values(responses_df.filter("NOT is_fallback"), "document_id") == [0]
