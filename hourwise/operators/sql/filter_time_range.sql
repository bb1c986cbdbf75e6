SELECT * FROM metrics_5m WHERE ts >= TIMESTAMP '2025-02-24 06:00:00' AND ts < TIMESTAMP '2025-03-03 12:00:00'
