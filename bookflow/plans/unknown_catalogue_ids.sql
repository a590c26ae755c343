-- Type and station ids used by archived orders that the catalogues lack.
SELECT 'type' AS kind, CAST(type_id AS BIGINT) AS id, count(*) AS rows,
       count(DISTINCT cycle_id) AS cycles, count(DISTINCT order_id) AS distinct_orders
FROM order_snapshots
WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT type_id FROM item_types)
GROUP BY type_id
UNION ALL
SELECT 'station', station_id, count(*), count(DISTINCT cycle_id), count(DISTINCT order_id)
FROM order_snapshots
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id
