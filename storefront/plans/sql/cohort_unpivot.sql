SELECT cohort_month, week_number, 'W' || week_number AS week_label, cohort_size, retention_pct
FROM heatmap_cells
