-- 70/10/20 split of the watch log by arrival order.
WITH p AS (SELECT event_id, row_number() OVER (ORDER BY event_id) - 1 AS i, count(*) OVER () AS n FROM watch_events)
SELECT event_id,
       CASE WHEN i < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
            WHEN i < floor(n * (CAST(0.7 AS DOUBLE) + CAST(0.1 AS DOUBLE))) THEN 'val' ELSE 'test' END AS dataset_split
FROM p
