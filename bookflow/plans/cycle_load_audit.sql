-- Unique orders, ignored duplicates and configured regions per archived cycle.
WITH r AS (
    SELECT cycle_id, count(*) AS n, count(DISTINCT order_id) AS u
    FROM (SELECT DISTINCT cycle_id, region_rank, page_no, item_pos, order_id FROM order_snapshots)
    GROUP BY 1
)
SELECT c.cycle_id,
       CAST(coalesce(r.u, 0) AS BIGINT) AS unique_orders,
       CAST(coalesce(r.n, 0) - coalesce(r.u, 0) AS BIGINT) AS duplicates_ignored,
       CAST(len(c.regions) AS INTEGER) AS configured_regions,
       CAST(len(list_distinct(c.regions)) AS INTEGER) AS polled_regions
FROM poll_cycles c LEFT JOIN r USING (cycle_id)
WHERE c.stored_as = 'rows'
