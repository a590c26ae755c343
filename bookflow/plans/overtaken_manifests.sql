-- Manifests written after the manifest of a later cycle of the same scanner.
SELECT m.cycle_id, m.scanner_id, count(*) AS overtaken_by,
       epoch_us(m.written_at) / 1e6 - CAST(m.frame_ts AS DOUBLE) AS delay_seconds
FROM poll_cycles m JOIN poll_cycles o
  ON o.scanner_id = m.scanner_id AND o.frame_ts > m.frame_ts AND o.written_at < m.written_at
GROUP BY m.cycle_id, m.scanner_id, m.written_at, m.frame_ts
