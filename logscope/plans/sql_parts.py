"""Reusable pieces of the reference SQL that states what each job returns.

The SQL is written for DuckDB over views named after the input tables
(``access_log``, ``ip_rules``, ``visit_log``, ``product_lines``, ``tokens``,
``visit_tallies``). Tests run it next to the Spark jobs and compare results.
Each piece is a common table expression; the per-job statements beside the
job code join them with ``WITH``.
"""

# Distinct well-formed rules: at least 7 fields, plain-digit bounds within
# the IPv4 range with start <= end, and a non-empty province (field 6).
RULES_CTE = r"""
rule_fields AS (
  SELECT line, string_split(line, '|') AS f FROM ip_rules
),
rules AS (
  SELECT DISTINCT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
         f[7] AS province
  FROM rule_fields
  WHERE len(f) >= 7
    AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) <= 4294967295 AND TRY_CAST(f[4] AS BIGINT) <= 4294967295
    AND TRY_CAST(f[3] AS BIGINT) <= TRY_CAST(f[4] AS BIGINT)
    AND f[7] <> ''
)"""

# Access lines with event_time (UTC), ip (field 1 text) and ip_num.
ACCESS_CTE = r"""
access_fields AS (
  SELECT *, string_split(line, '|') AS f FROM access_log
),
access_split AS (
  SELECT *, f[2] AS ip, string_split(f[2], '.') AS o FROM access_fields
),
access AS (
  SELECT line, source_file, received_at, ip,
         CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND TRY_CAST(o[1] AS BIGINT) <= 255 AND TRY_CAST(o[2] AS BIGINT) <= 255
                   AND TRY_CAST(o[3] AS BIGINT) <= 255 AND TRY_CAST(o[4] AS BIGINT) <= 255
              THEN TRY_CAST(o[1] AS BIGINT) * 16777216 + TRY_CAST(o[2] AS BIGINT) * 65536
                   + TRY_CAST(o[3] AS BIGINT) * 256 + TRY_CAST(o[4] AS BIGINT) END AS ip_num,
         CASE WHEN regexp_full_match(f[1], '[0-9]{14}')
              THEN try_strptime(f[1] || '+0000', '%Y%m%d%H%M%S%z') END AS event_time,
         contains(line, '|') AS has_separator
  FROM access_split
)"""

# Every access line with the province of the rule covering its address.
ATTRIBUTED_CTE = r"""
attributed AS (
  SELECT a.*, coalesce(r.province, 'unknow') AS province, r.start_ip, r.end_ip,
         r.province IS NULL AS missed
  FROM access a LEFT JOIN rules r ON a.ip_num BETWEEN r.start_ip AND r.end_ip
)"""

# Distinct timed access rows with path (field 3 up to its first question mark) and status.
REQUESTS_CTE = r"""
requests AS (
  SELECT ip_num, event_time, string_split(f[4], '?')[1] AS path,
         CASE WHEN regexp_full_match(f[5], '[0-9]{3}') THEN CAST(f[5] AS INTEGER) END AS status
  FROM (SELECT DISTINCT line, source_file, received_at, ip_num, event_time, string_split(line, '|') AS f FROM access)
  WHERE event_time IS NOT NULL
)"""

# Requests with a valid address and the start of the session they belong to.
SESSIONS_CTE = r"""
paused AS (
  SELECT *, epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY ip_num ORDER BY event_time)) AS pause
  FROM requests WHERE ip_num IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800)
              OVER (PARTITION BY ip_num ORDER BY event_time) AS session
  FROM paused
),
sessions AS (
  SELECT ip_num, event_time, path, min(event_time) OVER (PARTITION BY ip_num, session) AS session_start
  FROM numbered
)"""

# Visit URLs with page (after the last slash) and subject (NULL when malformed).
VISITS_CTE = r"""
visits AS (
  SELECT *, regexp_extract(line, '[^/]*$') AS page,
         CASE WHEN regexp_matches(line, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^./:?#]*)[^/]*/')
              THEN regexp_extract(line, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^./:?#]*)[^/]*/', 1)
         END AS subject
  FROM visit_log
),
good_visits AS (
  SELECT * FROM visits WHERE subject IS NOT NULL
)"""

# Product reports with name, price, amount (NULL unless well formed) and malformed.
PRODUCTS_CTE = r"""
product_split AS (
  SELECT *, string_split(line, ' ') AS p FROM product_lines
),
product_checked AS (
  SELECT *, coalesce(len(p) = 3 AND p[1] <> '' AND regexp_full_match(p[2], '[0-9]+(\.[0-9]+)?')
                     AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL,
                     false) AS ok
  FROM product_split
),
products AS (
  SELECT line, reported_at, source,
         CASE WHEN ok THEN p[1] END AS name,
         CASE WHEN ok THEN TRY_CAST(p[2] AS DOUBLE) END AS price,
         CASE WHEN ok THEN TRY_CAST(p[3] AS INTEGER) END AS amount,
         NOT ok AS malformed
  FROM product_checked
),
good_products AS (
  SELECT * FROM products WHERE NOT malformed
)"""


def with_ctes(*parts: str) -> str:
    """Join common table expressions into one ``WITH`` clause."""
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"
