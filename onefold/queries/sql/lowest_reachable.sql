-- Each id of `edges (a, b)` with the lowest id that a chain of edges leads to.
WITH RECURSIVE both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reached (id, origin) AS (
    SELECT a, a FROM both_ways GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON a = id
)
SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id
