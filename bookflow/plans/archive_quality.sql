-- Data-quality profile of every archived cycle.
SELECT s.cycle_id,
       count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_snapshots d WHERE d.cycle_id = s.cycle_id)) AS repeated_rows,
       count(*) FILTER (WHERE s.station_id IS NULL) AS null_station,
       count(*) FILTER (WHERE s.buy IS NULL) AS null_buy,
       count(*) FILTER (WHERE s.price IS NULL) AS null_price,
       count(*) FILTER (WHERE s.volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE s.volume = 0) AS zero_volume,
       count(*) FILTER (WHERE s.price <= 0.01 OR s.price >= 10000000000) AS absurd_price,
       count(*) FILTER (WHERE s.type_id IS NOT NULL AND s.type_id NOT IN (SELECT type_id FROM item_types)) AS unknown_type,
       count(*) FILTER (WHERE s.station_id IS NOT NULL AND s.station_id NOT IN (SELECT station_id FROM stations)) AS unknown_station
FROM order_snapshots s
GROUP BY s.cycle_id
