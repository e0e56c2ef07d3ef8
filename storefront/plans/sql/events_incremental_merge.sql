SELECT *, event_ts::DATE AS event_date FROM first_copies
