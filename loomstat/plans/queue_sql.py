"""DuckDB statements for the queue-number queries."""

QUEUE_VALUE_TOTAL = "SELECT coalesce(sum(value), 0)::BIGINT AS total FROM queue_numbers"

QUEUE_VALUES_BY_PARITY = """
SELECT (value % 2)::INT AS remainder, count(*)::BIGINT AS value_count, list(value ORDER BY value) AS vals
FROM queue_numbers WHERE value IS NOT NULL GROUP BY 1"""

QUEUE_VALUE_SQUARES = "SELECT batch_no, seq, value::BIGINT * value AS square FROM queue_numbers"

QUEUE_COMBINE_BY_KEY = """
SELECT batch_no, sum(s + 10)::BIGINT AS combined FROM (
  SELECT batch_no, seq // 10 AS bucket, sum(value) AS s FROM queue_numbers WHERE value IS NOT NULL GROUP BY 1, 2)
GROUP BY 1"""

QUEUE_SUM_OF_BUCKET_MAX = """
SELECT batch_no, sum(m)::BIGINT AS max_sum FROM (
  SELECT batch_no, seq // 10 AS bucket, max(value) AS m FROM queue_numbers WHERE value IS NOT NULL GROUP BY 1, 2)
GROUP BY 1"""

QUEUE_SUM_OF_BUCKET_EXTREMA = """
SELECT batch_no, sum(hi)::BIGINT AS max_sum, sum(lo)::BIGINT AS min_sum FROM (
  SELECT batch_no, seq // 10 AS bucket, max(value) AS hi, min(value) AS lo
  FROM queue_numbers WHERE value IS NOT NULL GROUP BY 1, 2)
GROUP BY 1"""
