"""DuckDB reference SQL for the crew jobs. Tests compare the Spark results against these queries."""

_RESPONSES_CTE = """
WITH replies AS (
    SELECT document_id, fetched_at, IF(json_valid(payload), payload, 'null')::JSON AS reply,
           (http_status < 400 AND json_type(reply, '$.number') IN ('BIGINT', 'UBIGINT')
            AND json_type(reply, '$.people') = 'ARRAY') IS NOT TRUE AS is_fallback,
           IF(is_fallback, 12, try_cast(reply ->> '$.number' AS BIGINT)) AS reported_number,
           IF(is_fallback,
              list_transform(range(1, 13), lambda n: {'name': 'Crew ' || n, 'craft': IF(n < 10, 'Alpha', 'Beta')}),
              list_transform(json_extract(reply, '$.people[*]'),
                             lambda one: {'name': (one ->> '$.name'), 'craft': (one ->> '$.craft')})) AS people
    FROM crew_documents)"""

CREW_MESSAGES = f"""{_RESPONSES_CTE}
SELECT document_id, list_position::INT AS list_position, reported_number, person.name AS person_name, person.craft,
       format('{{}} is currently in space flying on the {{}}! Hello! :)', person.name, person.craft) AS message,
       is_fallback
FROM (SELECT *, unnest(people) AS person, generate_subscripts(people, 1) AS list_position FROM replies)"""

CREW_HEADCOUNT = f"""{_RESPONSES_CTE}
SELECT document_id, fetched_at, is_fallback, reported_number, len(people)::INT AS listed_people,
       list_unique(list_transform(people, lambda person: person.craft))::INT AS crafts,
       reported_number = listed_people AS counts_agree
FROM replies"""
