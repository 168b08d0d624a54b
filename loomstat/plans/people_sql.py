"""DuckDB statements for the people queries, over ``person_json`` and ``person_csv``."""

PARSED_PEOPLE = r"""
WITH objects AS (
  SELECT record_id, line FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), parsed_people AS (
  SELECT record_id,
         CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
         CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(line ->> '$.age' AS BIGINT)
              WHEN json_type(line, '$.age') = 'DOUBLE'
                   AND (line ->> '$.age')::DOUBLE = floor((line ->> '$.age')::DOUBLE)
                   THEN try_cast((line ->> '$.age')::DOUBLE AS BIGINT)
              WHEN json_type(line, '$.age') = 'VARCHAR' AND regexp_full_match(line ->> '$.age', '-?[0-9]+')
                   THEN try_cast(line ->> '$.age' AS BIGINT)
         END AS age
  FROM objects
)"""

PEOPLE_JSON_PARSE = PARSED_PEOPLE + "\nSELECT record_id, name, age FROM parsed_people"

PEOPLE_JSON_SELECT = PARSED_PEOPLE + "\nSELECT record_id, name, age + 2 AS age_plus_2 FROM parsed_people"

PEOPLE_ADULTS = PARSED_PEOPLE + "\nSELECT record_id, name, age FROM parsed_people WHERE age > 18"

PEOPLE_AGE_SUM = PARSED_PEOPLE + "\nSELECT coalesce(sum(age), 0)::BIGINT AS age_sum FROM parsed_people"

PEOPLE_VIEW_QUERY = PEOPLE_JSON_PARSE

PARSED_TEXT_PEOPLE = r"""
WITH text_fields AS (
  SELECT record_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM person_csv
), text_people AS (
  SELECT record_id, f[1] AS name, f[2]::INT AS age FROM text_fields
  WHERE len(f) = 2 AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS INT) IS NOT NULL
)"""

PEOPLE_TEXT_PARSE = PARSED_TEXT_PEOPLE + "\nSELECT record_id, name, age FROM text_people"

PEOPLE_NAMES_FROM_TEXT = r"""
SELECT record_id, string_split(regexp_replace(line, '\r$', ''), ',')[1] AS name FROM person_csv"""

PEOPLE_FROM_ALL_FILES = PARSED_PEOPLE + PARSED_TEXT_PEOPLE.replace("WITH text_fields", ", text_fields") + """
SELECT 'json' AS source, record_id, name, age FROM parsed_people
UNION ALL SELECT 'csv', record_id, name, age::BIGINT FROM text_people"""

PERSON_FILES_ZIP = """
WITH a AS (SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS position FROM person_json),
     b AS (SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS position FROM person_csv)
SELECT a.position::BIGINT AS position, a.record_id AS json_record_id, b.record_id AS csv_record_id
FROM a JOIN b USING (position)"""
