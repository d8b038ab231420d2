-- Tests with inner gaps filled at constant growth, and their relative change.
WITH points AS {feed_points},
anchors AS (SELECT * FROM points WHERE y > 0),
filled AS (
    SELECT p.iso_code, p.date, a.y AS last_anchor,
           CASE WHEN p.y > 0 THEN p.y ELSE a.y * pow(b.y / a.y, (p.x - a.x) / (b.x - a.x)) END AS tested_geometric
    FROM points p
    ASOF LEFT JOIN anchors a ON a.iso_code = p.iso_code AND p.x >= a.x
    ASOF LEFT JOIN anchors b ON b.iso_code = p.iso_code AND p.x < b.x
)
SELECT iso_code, date, tested_geometric,
       coalesce(tested_geometric, last_anchor)
           / lag(coalesce(tested_geometric, last_anchor)) OVER (PARTITION BY iso_code ORDER BY date) - 1
           AS relative_change
FROM filled
