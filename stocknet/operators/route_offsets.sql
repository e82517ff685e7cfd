-- Days back per route and weekday: for a customer date on each weekday of one sample week,
-- the latest departure day whose arrival is not after it.
WITH pairs AS (SELECT DISTINCT origin, destination FROM route_legs),
sample AS (SELECT CAST(DATE '2026-01-05' + CAST(k AS INTEGER) AS DATE) AS cd FROM range(0, 7) r(k))
SELECT p.origin, p.destination, CAST(isodow(s.cd) - 1 AS INTEGER) AS weekday,
       CAST(min(s.cd - c.dep) AS INTEGER) AS days_back
FROM pairs p, sample s,
     LATERAL (SELECT CAST(s.cd - CAST(k AS INTEGER) AS DATE) AS dep FROM range(1, 15) r(k)) c,
     route_legs l
WHERE l.origin = p.origin AND l.destination = p.destination AND isodow(c.dep) - 1 = l.ship_day
  AND c.dep + (CASE WHEN (l.arrival_day - l.ship_day + 7) % 7 = 0 THEN 7 ELSE (l.arrival_day - l.ship_day + 7) % 7 END) <= s.cd
GROUP BY ALL
