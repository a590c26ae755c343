-- Load time, spacing to the previous frame and missed attempts per manifest.
SELECT cycle_id, scanner_id,
       CAST(frame_ts AS DOUBLE) - epoch_us(started_at) / 1e6 AS load_seconds,
       lag(cycle_id) OVER w AS prev_cycle_id,
       CAST(frame_ts - lag(frame_ts) OVER w AS BIGINT) AS interval_seconds,
       CAST(cycle_no - lag(cycle_no) OVER w - 1 AS INTEGER) AS missing_attempts
FROM poll_cycles
WINDOW w AS (PARTITION BY scanner_id ORDER BY cycle_no)
