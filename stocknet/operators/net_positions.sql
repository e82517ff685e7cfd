-- Netted positions of every line, built from the rules directly.
WITH lo AS ({line_orders}),
days AS (SELECT CAST(DATE '{as_of}' + CAST(k AS INTEGER) AS DATE) AS d, row_number() OVER (ORDER BY k) AS n
         FROM range(1, 40) r(k) WHERE isodow(CAST(DATE '{as_of}' + CAST(k AS INTEGER) AS DATE)) <= 5),
cut AS (SELECT max(d) FILTER (WHERE n = 3) AS c3, max(d) FILTER (WHERE n = 5) AS c5,
               max(d) FILTER (WHERE n = 10) AS c10 FROM days),
items AS (
    SELECT department, line, mat_number, delivery_plant, customer_order_number, customer_order_position,
           special_stock_indicator <> 'general_stock' AS special,
           sum(coalesce(orders_quantity, 0)) AS q,
           sum(CASE WHEN dispatch_date <= c3 THEN coalesce(orders_quantity, 0) ELSE 0 END) AS q3,
           sum(CASE WHEN dispatch_date <= c5 THEN coalesce(orders_quantity, 0) ELSE 0 END) AS q5,
           sum(CASE WHEN dispatch_date <= c10 THEN coalesce(orders_quantity, 0) ELSE 0 END) AS q10
    FROM lo, cut GROUP BY ALL),
tr AS (SELECT * FROM transit WHERE snapshot_date = DATE '{as_of}' AND transit_quantity > 0
         AND mat_number IS NOT NULL AND plant IS NOT NULL),
links AS (SELECT DISTINCT purchase_order_number, purchase_order_position, customer_order_number,
                 customer_order_position FROM po_links),
bt AS (SELECT t.department, t.mat_number, t.plant, l.customer_order_number, l.customer_order_position,
              sum(CAST(t.transit_quantity AS DECIMAL(18,3))) AS qty
       FROM tr t JOIN links l USING (purchase_order_number, purchase_order_position)
       WHERE t.special_stock_indicator = 'E' GROUP BY ALL),
ft AS (SELECT t.department, t.mat_number, t.plant, sum(CAST(t.transit_quantity AS DECIMAL(18,3))) AS qty
       FROM tr t WHERE NOT (coalesce(t.special_stock_indicator, '') = 'E' AND EXISTS (
             SELECT 1 FROM links l WHERE l.purchase_order_number = t.purchase_order_number
               AND l.purchase_order_position = t.purchase_order_position))
       GROUP BY ALL),
locs AS (SELECT DISTINCT department, unnest(storage_locations) AS loc FROM line_rules),
st AS (SELECT l.department, s.mat_number, s.delivery_plant, CAST(s.stock_quantity AS DECIMAL(18,3)) AS qty,
              CASE WHEN trim(s.customer_order_number, ' ') = '' OR s.customer_order_number IS NULL THEN NULL WHEN length(s.customer_order_number) < 10 THEN lpad(s.customer_order_number, 10, '0') ELSE s.customer_order_number END AS ord, CASE WHEN trim(s.customer_order_position, ' ') = '' OR s.customer_order_position IS NULL THEN NULL WHEN length(s.customer_order_position) < 6 THEN lpad(s.customer_order_position, 6, '0') ELSE s.customer_order_position END AS pos
       FROM stock s JOIN locs l ON s.storage_location = l.loc
       WHERE s.snapshot_date = DATE '{as_of}' AND s.mat_number IS NOT NULL),
bs AS (SELECT department, mat_number, ord, pos, coalesce(sum(qty), 0) AS qty FROM st WHERE ord IS NOT NULL GROUP BY ALL),
fs AS (SELECT department, mat_number, delivery_plant, coalesce(sum(qty), 0) AS qty FROM st WHERE ord IS NULL GROUP BY ALL),
kb AS (SELECT mat_number, CAST(num_of_containers * container_capacity AS DECIMAL(18,3)) AS kq FROM (
         SELECT *, row_number() OVER (PARTITION BY mat_number ORDER BY src_row) AS rn FROM kanban) WHERE rn = 1),
rules AS (SELECT line, department, unnest(controllers) AS ctrl, prefixes, include_kanban, kanban_plant FROM line_rules),
sr AS (SELECT DISTINCT r.line, r.department, s.src_row, s.mat_number, s.plant,
              CAST(s.safety_stock AS DECIMAL(18,3))
                + CASE WHEN r.include_kanban AND s.plant = r.kanban_plant THEN coalesce(kb.kq, 0) ELSE 0 END AS eff
       FROM safety_stock s JOIN rules r ON s.department = r.department AND s.mrp_controller = r.ctrl
       LEFT JOIN kb ON kb.mat_number = s.mat_number
       WHERE len(list_filter(r.prefixes, lambda x: starts_with(s.mat_description, x))) > 0
         AND NOT coalesce(starts_with(s.mat_number, '99'), false)
         AND s.mat_number IS NOT NULL AND s.plant IS NOT NULL),
sf AS (SELECT line, department, mat_number, plant,
              (SELECT x.eff FROM sr x WHERE x.line = g.line AND x.mat_number = g.mat_number AND x.plant = g.plant
                 AND x.eff IS NOT NULL ORDER BY x.src_row LIMIT 1) AS safety
       FROM (SELECT DISTINCT line, department, mat_number, plant FROM sr) g),
it AS (SELECT i.*, bt.qty AS item_transit FROM items i LEFT JOIN bt
         ON bt.department = i.department AND bt.mat_number = i.mat_number AND bt.plant = i.delivery_plant
        AND bt.customer_order_number = i.customer_order_number AND bt.customer_order_position = i.customer_order_position),
pools AS (SELECT department, line, mat_number, delivery_plant, sum(q) AS q, sum(q3) AS q3, sum(q5) AS q5,
                 sum(q10) AS q10, sum(coalesce(item_transit, 0)) AS own_t
          FROM it WHERE NOT special GROUP BY ALL),
gen AS (
    SELECT coalesce(p.department, sf.department) AS department, coalesce(p.line, sf.line) AS line,
           coalesce(p.mat_number, sf.mat_number) AS mat_number, coalesce(p.delivery_plant, sf.plant) AS delivery_plant,
           CASE WHEN p.line IS NOT NULL THEN 'grouped_orders' ELSE 'general_stock_position' END AS customer_order_number,
           CAST(NULL AS VARCHAR) AS customer_order_position,
           coalesce(p.q, 0) AS q, coalesce(p.q3, 0) AS q3, coalesce(p.q5, 0) AS q5, coalesce(p.q10, 0) AS q10,
           coalesce(sf.safety, 0) AS safety,
           coalesce(p.own_t, 0) + CASE WHEN sf.line IS NOT NULL THEN coalesce(ft.qty, 0) ELSE 0 END AS transit,
           coalesce(fs.qty, 0) AS stock
    FROM pools p FULL JOIN sf ON p.line = sf.line AND p.mat_number = sf.mat_number AND p.delivery_plant = sf.plant
    LEFT JOIN fs ON fs.department = coalesce(p.department, sf.department)
     AND fs.mat_number = coalesce(p.mat_number, sf.mat_number) AND fs.delivery_plant = coalesce(p.delivery_plant, sf.plant)
    LEFT JOIN ft ON ft.department = coalesce(p.department, sf.department)
     AND ft.mat_number = coalesce(p.mat_number, sf.mat_number) AND ft.plant = coalesce(p.delivery_plant, sf.plant)),
spec AS (
    SELECT it.department, it.line, it.mat_number, it.delivery_plant, it.customer_order_number,
           it.customer_order_position, it.q, it.q3, it.q5, it.q10, 0 AS safety,
           coalesce(it.item_transit, 0) AS transit, coalesce(bs.qty, 0) AS stock
    FROM it LEFT JOIN bs ON bs.department = it.department AND bs.mat_number = it.mat_number
     AND bs.ord = it.customer_order_number AND bs.pos = it.customer_order_position
    WHERE it.special),
pos AS (SELECT * FROM gen UNION ALL SELECT * FROM spec)
SELECT department, line, mat_number, delivery_plant, customer_order_number, customer_order_position,
       CAST(q AS DECIMAL(18,3)) AS orders_quantity, CAST(q3 AS DECIMAL(18,3)) AS orders_quantity_3_days,
       CAST(q5 AS DECIMAL(18,3)) AS orders_quantity_5_days, CAST(q10 AS DECIMAL(18,3)) AS orders_quantity_10_days,
       CAST(safety AS DECIMAL(18,3)) AS safety_stock, CAST(transit AS DECIMAL(18,3)) AS transit_quantity,
       CAST(stock AS DECIMAL(18,3)) AS stock_quantity,
       CAST(greatest(0, q + safety - stock - transit) AS DECIMAL(18,3)) AS to_be_produced_all,
       CAST(greatest(0, q - stock - transit) AS DECIMAL(18,3)) AS to_be_produced_gr_c,
       CAST(greatest(0, q3 - stock - transit) AS DECIMAL(18,3)) AS to_be_produced_gr_c_3_days,
       CAST(greatest(0, q5 - stock - transit) AS DECIMAL(18,3)) AS to_be_produced_gr_c_5_days,
       CAST(greatest(0, q10 - stock - transit) AS DECIMAL(18,3)) AS to_be_produced_gr_c_10_days
FROM pos
