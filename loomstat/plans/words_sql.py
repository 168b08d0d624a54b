"""DuckDB statements for the word counts over ``text_lines``."""

WORD_COUNT = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

WORD_COUNT_TO_TEXT = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""
