-- Landed page sets of cycles that have no manifest.
SELECT cycle_id, region_id, count(*) AS pages,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT * FROM feed_pages) p
WHERE cycle_id NOT IN (SELECT cycle_id FROM poll_cycles)
GROUP BY 1, 2
