WITH seen AS (
    SELECT department, purchase_order_number, purchase_order_position, min(snapshot_date) AS first_seen
    FROM transit GROUP BY ALL
), trips AS (
    SELECT t.src_row, s.first_seen + wait.n + CASE WHEN l.arrival_day = l.ship_day THEN 7
           ELSE (l.arrival_day - l.ship_day + 7) % 7 END AS arrival, s.first_seen
    FROM transit t
    JOIN seen s USING (department, purchase_order_number, purchase_order_position)
    JOIN route_legs l ON l.origin = t.supplying_plant AND l.destination = t.plant
    JOIN (SELECT unnest(range(7))::INTEGER AS n) wait ON isodow(s.first_seen + wait.n) - 1 = l.ship_day
    WHERE t.snapshot_date = DATE '{as_of}' AND t.transit_quantity > 0 AND t.supplying_plant <> t.plant
)
SELECT t.src_row, department, purchase_order_number, purchase_order_position, mat_number, supplying_plant, plant,
       transit_quantity, min(first_seen) AS first_seen, min(arrival) AS expected_arrival,
       (DATE '{as_of}' - min(arrival))::INTEGER AS days_overdue
FROM trips JOIN transit t USING (src_row)
GROUP BY ALL HAVING min(arrival) < DATE '{as_of}'
