"""DuckDB statements for the ad-click queries, over the raw ``ad_log`` table."""

KEPT_CLICKS = r"""
WITH split_lines AS (
  SELECT record_id, regexp_replace(line, '\r$', '') AS text,
         string_split(regexp_replace(line, '\r$', ''), ' ') AS f
  FROM ad_log
), accepted AS (
  SELECT * FROM split_lines
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
    AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND regexp_full_match(f[5], '[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
), kept_clicks AS (
  SELECT min(record_id) AS record_id, any_value(f) AS f FROM accepted GROUP BY text
)"""

INGEST_AD_LOG = KEPT_CLICKS + """
SELECT record_id, make_timestamp(f[1]::BIGINT * 1000) AS click_time,
       f[2] AS province, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
FROM kept_clicks"""

PROVINCE_TOP_ADS = KEPT_CLICKS + """
, counts AS (SELECT f[2] AS province, f[5] AS ad_id, count(*)::BIGINT AS click_count FROM kept_clicks GROUP BY 1, 2)
SELECT province, rank::INT AS rank, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY click_count DESC, ad_id) AS rank FROM counts)
WHERE rank <= 3"""

TOP_ADS_OVERALL = KEPT_CLICKS + """
SELECT f[5] AS ad_id, count(*)::BIGINT AS click_count FROM kept_clicks GROUP BY 1
ORDER BY click_count DESC, ad_id LIMIT 10"""

AD_LOG_QUARANTINE = KEPT_CLICKS + """
SELECT record_id, line FROM ad_log WHERE record_id NOT IN (SELECT record_id FROM accepted)"""
