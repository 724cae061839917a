-- Season labels in four spellings per schedule season, parsed into years with a validity flag.
WITH y AS (SELECT DISTINCT CAST(SEASON AS INTEGER) AS y FROM schedule),
l AS (
  SELECT DISTINCT label FROM (
    SELECT CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS label FROM y
    UNION ALL SELECT CAST(y AS VARCHAR) || '-' || CAST(y + 1 AS VARCHAR) FROM y
    UNION ALL SELECT CAST(y AS VARCHAR) FROM y
    UNION ALL SELECT CAST(y AS VARCHAR) || '-' || lpad(CAST((y + 2) % 100 AS VARCHAR), 2, '0') FROM y
  )
), p AS (
  SELECT label, string_split(label, '-') AS parts FROM l
), q AS (
  SELECT label,
         len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]{4}')
           AND (regexp_full_match(parts[2], '[0-9]{2}') OR regexp_full_match(parts[2], '[0-9]{4}')) AS ok,
         parts
  FROM p
), r AS (
  SELECT label,
         CASE WHEN ok THEN CAST(parts[1] AS INTEGER) END AS start_year,
         CASE WHEN ok AND length(parts[2]) = 2 THEN (CAST(parts[1] AS INTEGER) // 100) * 100 + CAST(parts[2] AS INTEGER)
              WHEN ok THEN CAST(parts[2] AS INTEGER) END AS end_year
  FROM q
)
SELECT label, start_year, end_year, coalesce(start_year IS NOT NULL AND end_year = start_year + 1, false) AS is_valid FROM r
