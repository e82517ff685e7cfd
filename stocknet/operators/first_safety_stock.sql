-- First non-NULL description and safety stock per key, column by column.
SELECT department, mat_number, plant,
       (SELECT x.mat_description FROM safety_stock x WHERE x.department = g.department AND x.mat_number = g.mat_number
          AND x.plant = g.plant AND x.mat_description IS NOT NULL ORDER BY x.src_row LIMIT 1) AS mat_description,
       (SELECT x.safety_stock FROM safety_stock x WHERE x.department = g.department AND x.mat_number = g.mat_number
          AND x.plant = g.plant AND x.safety_stock IS NOT NULL ORDER BY x.src_row LIMIT 1) AS safety_stock,
       n_rows
FROM (SELECT department, mat_number, plant, count(*) AS n_rows FROM safety_stock
      WHERE mat_number IS NOT NULL AND plant IS NOT NULL GROUP BY ALL) g
