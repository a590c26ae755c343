-- Orders fetched per polled region of each archived cycle, repeats once, zero when empty.
WITH listed AS (
    SELECT cycle_id, unnest(regions) AS region_id, unnest(range(len(regions))) AS pos
    FROM poll_cycles WHERE stored_as = 'rows'
), polled AS (
    SELECT cycle_id, region_id, CAST(min(pos) AS INTEGER) AS region_rank FROM listed GROUP BY 1, 2
), fetched AS (
    SELECT cycle_id, region_id, count(*) AS n
    FROM (SELECT DISTINCT cycle_id, region_id, region_rank, page_no, item_pos FROM order_snapshots)
    GROUP BY 1, 2
)
SELECT p.cycle_id, p.region_id, p.region_rank, CAST(coalesce(f.n, 0) AS BIGINT) AS orders_fetched
FROM polled p LEFT JOIN fetched f USING (cycle_id, region_id)
