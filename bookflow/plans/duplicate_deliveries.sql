-- Order ids delivered more than once in a cycle, with the kept copy and whether copies disagree.
WITH r AS (SELECT DISTINCT * EXCLUDE (archived_at) FROM order_snapshots),
f AS (
    SELECT * FROM r
    QUALIFY row_number() OVER (PARTITION BY cycle_id, order_id ORDER BY region_rank, page_no, item_pos) = 1
)
SELECT r.cycle_id, r.order_id, count(*) AS copies, count(DISTINCT r.region_id) AS regions,
       any_value(f.region_id) AS winner_region_id, any_value(f.page_no) AS winner_page_no,
       any_value(f.item_pos) AS winner_item_pos,
       bool_or(r.type_id IS DISTINCT FROM f.type_id OR r.station_id IS DISTINCT FROM f.station_id
            OR r.volume_entered IS DISTINCT FROM f.volume_entered OR r.volume IS DISTINCT FROM f.volume
            OR r.min_volume IS DISTINCT FROM f.min_volume OR r.buy IS DISTINCT FROM f.buy
            OR r.price IS DISTINCT FROM f.price OR r.issued_date IS DISTINCT FROM f.issued_date
            OR r.duration IS DISTINCT FROM f.duration) AS values_differ
FROM r JOIN f USING (cycle_id, order_id)
GROUP BY 1, 2
HAVING count(*) > 1
