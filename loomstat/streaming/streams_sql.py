"""DuckDB statements for the deterministic stream results.

Batches and windows are defined on the stamped arrival time, so each stream's final result
is a plain query over the stored table.  Streams over Kafka bytes are not stated here because
DuckDB cannot decode ill-formed UTF-8; the action-log streams' three-day repeat rule is
sequential per line and is checked against a direct computation in the tests instead.
"""

_SOCKET_TOKENS = """
WITH tokens AS (
  SELECT epoch(arrived_at) AS t, line_id, unnest(string_split(value, ' ')) AS word
  FROM text_lines WHERE source = '{source}'
)"""


def _batch_counts(source: str, seconds: int) -> str:
    return _SOCKET_TOKENS.format(source=source) + f"""
SELECT to_timestamp(floor(t / {seconds}) * {seconds}) AS batch_start, word, count(*)::BIGINT AS count
FROM tokens WHERE word <> '' GROUP BY 1, 2"""


def _window_counts(length: int, slide: int, windows: int) -> str:
    return _SOCKET_TOKENS.format(source="socket") + f"""
, ends AS (
  SELECT floor(t / {slide}) * {slide} + {slide} * (i + 1) AS e, t, word
  FROM tokens, range({windows}) AS r(i) WHERE word <> ''
)
SELECT to_timestamp(e - {length}) AS window_start, to_timestamp(e) AS window_end, word, count(*)::BIGINT AS count
FROM ends WHERE e <= t + {length} GROUP BY e, word"""


STREAM_SOCKET_WORD_COUNT = _batch_counts("socket", 5)
STREAM_RECEIVER_WORD_COUNT = _batch_counts("receiver", 5)
STREAM_TRANSFORM_WORD_COUNT = _batch_counts("socket", 3)

STREAM_RUNNING_WORD_COUNT = _SOCKET_TOKENS.format(source="socket") + """
SELECT word, count(*)::BIGINT AS count FROM tokens WHERE word <> '' GROUP BY word"""

STREAM_SLIDING_WORD_COUNT = _window_counts(9, 3, 3)
STREAM_HOPPING_WORD_COUNT = _window_counts(9, 6, 2)
STREAM_WINDOW_POSITIVE_COUNTS = STREAM_HOPPING_WORD_COUNT

STREAM_PREVIEW_ROWS = """
SELECT batch_start, line_id, value FROM (
  SELECT to_timestamp(floor(epoch(arrived_at) / 5) * 5) AS batch_start, line_id, value
  FROM text_lines WHERE source = 'socket')
QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY line_id) <= 10"""

STREAM_QUEUE_BATCH_SUM = """
SELECT batch_no, sum(value)::BIGINT AS total FROM queue_numbers WHERE value IS NOT NULL GROUP BY batch_no"""

STREAM_QUEUE_ALL_AT_ONCE = """
SELECT to_timestamp(floor(epoch(enqueued_at) / 4) * 4) AS interval_start, sum(value)::BIGINT AS total
FROM queue_numbers WHERE value IS NOT NULL GROUP BY 1"""
