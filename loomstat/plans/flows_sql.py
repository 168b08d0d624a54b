"""DuckDB statements for the seeded fold of page-flow names."""

PAGE_FLOW_FOLD = """
WITH p AS (SELECT flow_name, row_number() OVER (ORDER BY flow_id) - 1 AS pos, count(*) OVER () AS n FROM page_flows),
     b AS (SELECT ((pos + 1) * 2 - 1) // n AS bucket, 'x' || string_agg(flow_name, '' ORDER BY pos) AS part
           FROM p GROUP BY 1)
SELECT 'x' || coalesce(string_agg(part, '' ORDER BY bucket), '') AS folded FROM b"""
