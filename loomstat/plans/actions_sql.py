"""DuckDB statements stating what the action-log queries return.

Each constant reads the raw ``action_log`` table and is used by the tests to check the Spark
jobs row for row.  ``KEPT_ACTIONS`` is the shared prefix: validation, typing and
de-duplication of the log.
"""

KEPT_ACTIONS = r"""
WITH split_lines AS (
  SELECT record_id, regexp_replace(line, '\r$', '') AS text,
         string_split(regexp_replace(line, '\r$', ''), '_') AS f
  FROM action_log
), tagged AS (
  SELECT record_id, text, f,
    CASE WHEN len(f) <> 13 THEN 'field_count'
         WHEN NOT (
           regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
           AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL
           AND regexp_full_match(f[2], '[0-9]+') AND length(f[3]) > 0 AND regexp_full_match(f[4], '[0-9]+')
           AND regexp_full_match(f[7], '-1|[0-9]+') AND regexp_full_match(f[8], '-1|[0-9]+')
           AND regexp_full_match(f[9], 'null|[0-9]+(,[0-9]+)*') AND regexp_full_match(f[10], 'null|[0-9]+(,[0-9]+)*')
           AND regexp_full_match(f[11], 'null|[0-9]+(,[0-9]+)*') AND regexp_full_match(f[12], 'null|[0-9]+(,[0-9]+)*')
           AND regexp_full_match(f[13], '[0-9]+')) THEN 'bad_value'
    END AS reason
  FROM split_lines
), kept_text AS (
  SELECT min(record_id) AS record_id, text, any_value(f) AS f FROM tagged WHERE reason IS NULL GROUP BY text
), kept_actions AS (
  SELECT record_id,
         strptime(f[1], '%Y-%m-%d')::DATE AS date,
         f[2] AS user_id, f[3] AS session_id, f[4] AS page_id,
         strptime(f[5], '%Y-%m-%d %H:%M:%S') AS action_time,
         nullif(f[6], 'null') AS search_keyword,
         nullif(f[7], '-1') AS click_category_id,
         nullif(f[8], '-1') AS click_product_id,
         CASE WHEN f[9] = 'null' THEN NULL ELSE string_split(f[9], ',') END AS order_category_ids,
         CASE WHEN f[10] = 'null' THEN NULL ELSE string_split(f[10], ',') END AS order_product_ids,
         CASE WHEN f[11] = 'null' THEN NULL ELSE string_split(f[11], ',') END AS pay_category_ids,
         CASE WHEN f[12] = 'null' THEN NULL ELSE string_split(f[12], ',') END AS pay_product_ids,
         f[13] AS city_id
  FROM kept_text
)"""

INGEST_ACTION_LOG = KEPT_ACTIONS + "\nSELECT * FROM kept_actions"

ACTION_LOG_QUALITY_COUNTS = KEPT_ACTIONS + """
SELECT * FROM (VALUES
  ('total_lines', (SELECT count(*) FROM tagged)),
  ('rejected_field_count', (SELECT count(*) FROM tagged WHERE reason = 'field_count')),
  ('rejected_bad_value', (SELECT count(*) FROM tagged WHERE reason = 'bad_value')),
  ('duplicate_lines', (SELECT count(*) FROM tagged WHERE reason IS NULL) - (SELECT count(*) FROM kept_text)),
  ('kept_lines', (SELECT count(*) FROM kept_text))) AS m(metric, line_count)"""

_CATEGORY_EVENTS = """, category_events AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM kept_actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(order_category_ids), 'order' FROM kept_actions WHERE order_category_ids IS NOT NULL
  UNION ALL SELECT unnest(pay_category_ids), 'pay' FROM kept_actions WHERE pay_category_ids IS NOT NULL
), category_counts AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click')::BIGINT AS click_count,
         count(*) FILTER (WHERE kind = 'order')::BIGINT AS order_count,
         count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pay_count
  FROM category_events GROUP BY category_id
), top10 AS (
  SELECT * FROM category_counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
)"""

CATEGORY_ACTION_COUNTS = KEPT_ACTIONS + _CATEGORY_EVENTS + "\nSELECT * FROM category_counts"

CATEGORY_TOP10 = KEPT_ACTIONS + _CATEGORY_EVENTS + "\nSELECT * FROM top10"

_TOP_SESSIONS = """, session_clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*)::BIGINT AS click_count
  FROM kept_actions WHERE click_category_id IN (SELECT category_id FROM top10)
  GROUP BY 1, 2
), top_sessions AS (
  SELECT category_id, session_id, click_count FROM session_clicks
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) <= 10
)"""

CATEGORY_TOP_SESSIONS = KEPT_ACTIONS + _CATEGORY_EVENTS + _TOP_SESSIONS + "\nSELECT * FROM top_sessions"

TOP_CATEGORY_ACTIONS = KEPT_ACTIONS + _CATEGORY_EVENTS + """
SELECT record_id, session_id, click_category_id FROM kept_actions
WHERE click_category_id IN (SELECT category_id FROM top10)"""

CLICKERS_WITHOUT_ORDERS = KEPT_ACTIONS + """
SELECT record_id, user_id FROM kept_actions a
WHERE click_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM kept_actions b WHERE b.order_category_ids IS NOT NULL AND b.user_id = a.user_id)"""

CATEGORY_CITY_CLICK_MATRIX = KEPT_ACTIONS + """
, cats AS (SELECT DISTINCT click_category_id AS category_id FROM kept_actions WHERE click_category_id IS NOT NULL),
  cities AS (SELECT DISTINCT city_id FROM kept_actions),
  clicks AS (SELECT click_category_id AS category_id, city_id, count(*) AS n FROM kept_actions
             WHERE click_category_id IS NOT NULL GROUP BY 1, 2)
SELECT c.category_id, t.city_id, coalesce(k.n, 0)::BIGINT AS click_count
FROM cats c CROSS JOIN cities t LEFT JOIN clicks k ON k.category_id = c.category_id AND k.city_id = t.city_id"""

_STEPS = """, ordered AS (
  SELECT session_id, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, record_id) AS next_page
  FROM kept_actions
), steps AS (
  SELECT page_id AS from_page, next_page AS to_page, count(*)::BIGINT AS step_count
  FROM ordered WHERE next_page IS NOT NULL GROUP BY 1, 2
)"""

PAGE_STEP_COUNTS = KEPT_ACTIONS + _STEPS + "\nSELECT * FROM steps"

PAGE_CONVERSION = KEPT_ACTIONS + _STEPS + """
, items AS (
  SELECT flow_id, list_transform(string_split(path, ','), lambda x: trim(x, ' ')) AS p FROM page_flows
), flow_steps AS (
  SELECT flow_id, i::INT AS step_no, p[i] AS from_page, p[i + 1] AS to_page
  FROM items, range(1, len(p)) AS r(i)
), visits AS (SELECT page_id, count(*) AS n FROM kept_actions GROUP BY 1)
SELECT s.flow_id, s.step_no, s.from_page, s.to_page,
       coalesce(v.n, 0)::BIGINT AS from_visits, coalesce(t.step_count, 0)::BIGINT AS step_count,
       CASE WHEN coalesce(v.n, 0) = 0 THEN NULL ELSE coalesce(t.step_count, 0) / v.n END::DOUBLE AS rate
FROM flow_steps s
LEFT JOIN steps t ON t.from_page = s.from_page AND t.to_page = s.to_page
LEFT JOIN visits v ON v.page_id = s.from_page"""

SESSION_PAGE_PATHS = KEPT_ACTIONS + """
SELECT session_id,
       list_sort(list_distinct(list(user_id))) AS user_ids,
       list(page_id ORDER BY action_time, record_id) AS pages,
       count(*)::BIGINT AS action_count,
       min(action_time) AS first_action_time, max(action_time) AS last_action_time
FROM kept_actions GROUP BY session_id"""

ACTION_LOG_LINE_NUMBERS = """
SELECT record_id, (row_number() OVER (ORDER BY record_id) - 1)::BIGINT AS line_no FROM action_log"""

ACTION_LOG_QUARANTINE = KEPT_ACTIONS + """
SELECT t.record_id, a.line, t.reason FROM tagged t JOIN action_log a USING (record_id) WHERE t.reason IS NOT NULL"""

LATE_ACTION_SHARE = KEPT_ACTIONS.replace(
    "SELECT min(record_id) AS record_id, text, any_value(f) AS f FROM tagged WHERE reason IS NULL GROUP BY text",
    "SELECT min(record_id) AS record_id, text, any_value(f) AS f, arg_min(ingested_at, record_id) AS ingested_at "
    "FROM (SELECT t.*, a.ingested_at FROM tagged t JOIN action_log a USING (record_id)) WHERE reason IS NULL GROUP BY text"
) + """
SELECT strptime(f[5], '%Y-%m-%d %H:%M:%S')::DATE AS action_date, count(*)::BIGINT AS kept_lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(strptime(f[5], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ)
                        > 3600000000)::BIGINT AS late_lines,
       (count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(strptime(f[5], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ)
                         > 3600000000) / count(*))::DOUBLE AS late_share
FROM kept_text GROUP BY 1"""

CATEGORY_DAILY_TREND = KEPT_ACTIONS + """
, daily_events AS (
  SELECT action_time::DATE AS action_date, click_category_id AS category_id, 'click' AS kind
  FROM kept_actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT action_time::DATE, unnest(order_category_ids), 'order' FROM kept_actions WHERE order_category_ids IS NOT NULL
  UNION ALL SELECT action_time::DATE, unnest(pay_category_ids), 'pay' FROM kept_actions WHERE pay_category_ids IS NOT NULL
)
SELECT action_date, category_id,
       count(*) FILTER (WHERE kind = 'click')::BIGINT AS click_count,
       count(*) FILTER (WHERE kind = 'order')::BIGINT AS order_count,
       count(*) FILTER (WHERE kind = 'pay')::BIGINT AS pay_count
FROM daily_events GROUP BY 1, 2"""
