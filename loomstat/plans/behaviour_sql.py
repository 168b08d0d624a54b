"""DuckDB statement for the orders credited to ads, over the raw ``ad_log`` and ``action_log`` tables."""

from loomstat.plans.actions_sql import KEPT_ACTIONS
from loomstat.plans.ads_sql import KEPT_CLICKS

AD_ORDER_ATTRIBUTION = f"""
WITH clicks AS ({KEPT_CLICKS}
  SELECT record_id, f[1]::BIGINT AS ms, f[4] AS user_id, f[5] AS ad_id FROM kept_clicks
), orders AS ({KEPT_ACTIONS}
  SELECT record_id AS order_id, user_id, epoch_ms(action_time) AS ms FROM kept_actions WHERE order_product_ids IS NOT NULL
), credited AS (
  SELECT order_id, user_id, ad_id FROM orders JOIN clicks USING (user_id) WHERE clicks.ms <= orders.ms
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY clicks.ms DESC, record_id DESC) = 1
), ads AS (
  SELECT ad_id, count(*)::BIGINT AS click_count FROM clicks GROUP BY ad_id
)
SELECT ad_id, click_count, count(order_id)::BIGINT AS order_count, count(DISTINCT user_id)::BIGINT AS buyer_count
FROM ads LEFT JOIN credited USING (ad_id) GROUP BY ad_id, click_count"""
