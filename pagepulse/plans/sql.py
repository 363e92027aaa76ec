"""Shared SQL fragments for the reference statements (DuckDB dialect).

They restate the parsing rules with regular expressions, independently of
the Spark column expressions, so a test comparing both checks the parser.
"""

# Valid access lines with their page: between the first and last double
# quote, then between the first and last space, then after the last '/'.
ACCESS_PAGES_CTE = r"""
access_pages AS (
  SELECT a.*,
         regexp_extract(regexp_extract(req, '(?s)^[^ ]* (.*) ', 1), '(?s)([^/]*)$', 1) AS page
  FROM (SELECT *, regexp_extract(value, '(?s)^[^"]*"(.*)"', 1) AS req FROM access_log) a
  WHERE regexp_matches(value, '(?s)^[^"]*".*"')
    AND regexp_matches(req, '(?s)^[^ ]* .* ')
)"""

# User-action lines split into tokens after removing trailing spaces.
ACTION_TOKENS_CTE = r"""
action_tokens AS (
  SELECT *, string_split(regexp_replace(value, ' +$', ''), ' ') AS tok
  FROM action_log
),
typed_actions AS (
  SELECT *, tok[1] AS date, TRY_CAST(tok[2] AS BIGINT) AS ts_ms, tok[3] AS userid,
         tok[4] AS pageid, tok[5] AS plate, tok[6] AS behavior
  FROM action_tokens
  WHERE len(tok) >= 6
    AND regexp_matches(tok[2], '^[+-]?[0-9]+$')
    AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL
)"""
