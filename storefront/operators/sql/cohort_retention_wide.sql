PIVOT (SELECT cohort_month, cohort_size, 'w' || week_number AS week, retention_pct FROM heatmap_cells)
ON week IN ('w0', 'w1', 'w2', 'w3', 'w4', 'w5', 'w6', 'w7', 'w8', 'w9', 'w10', 'w11')
USING max(retention_pct)
