-- First-seen copy of every order id per cycle, in arrival order.
SELECT cycle_id, order_id, region_id, region_rank, page_no, item_pos, type_id, station_id,
       volume_entered, volume, min_volume, buy, price, issued_date, duration
FROM order_snapshots
QUALIFY row_number() OVER (PARTITION BY cycle_id, order_id ORDER BY region_rank, page_no, item_pos) = 1
