SELECT line_id, target_table, outcome FROM csv_outcomes
