-- Fetch outcomes per season and resource.
WITH g AS (
  SELECT SEASON_ID, resource, GAME_ID, count(*) FILTER (WHERE status = 'ok') AS ok FROM fetch_attempts GROUP BY 1, 2, 3
), f AS (
  SELECT SEASON_ID, resource, count(*) AS games_tried, count(*) FILTER (WHERE ok = 0) AS games_failed FROM g GROUP BY 1, 2
), a AS (
  SELECT SEASON_ID, resource, count(*) AS attempts, count(*) FILTER (WHERE attempt > 1) AS retries,
         count(*) FILTER (WHERE status = 'timeout') AS timeouts, count(*) FILTER (WHERE status = 'error') AS errors,
         count(*) FILTER (WHERE http_status = 429) AS rate_limited,
         avg(elapsed_ms) FILTER (WHERE status = 'ok') AS mean_ok_ms
  FROM fetch_attempts GROUP BY 1, 2
)
SELECT a.SEASON_ID, a.resource, CAST(games_tried AS BIGINT) AS games_tried, CAST(games_failed AS BIGINT) AS games_failed,
       CAST(attempts AS BIGINT) AS attempts, CAST(retries AS BIGINT) AS retries, CAST(timeouts AS BIGINT) AS timeouts,
       CAST(errors AS BIGINT) AS errors, CAST(rate_limited AS BIGINT) AS rate_limited, mean_ok_ms
FROM a JOIN f ON a.SEASON_ID = f.SEASON_ID AND a.resource = f.resource
