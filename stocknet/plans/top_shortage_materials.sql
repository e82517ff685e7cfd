WITH positions AS ({positions})
SELECT * FROM (SELECT line, CAST(row_number() OVER (PARTITION BY line ORDER BY to_be_produced_gr_c DESC, mat_number,
                      delivery_plant, customer_order_number) AS INTEGER) AS rank,
                      mat_number, delivery_plant, customer_order_number, to_be_produced_gr_c
               FROM positions WHERE to_be_produced_gr_c > 0) WHERE rank <= 10
