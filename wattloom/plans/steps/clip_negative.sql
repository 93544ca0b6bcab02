SELECT row_id, total_consumption_wh,
    CASE WHEN total_consumption_wh < 0 THEN 0 ELSE total_consumption_wh END AS clipped_wh
FROM readings
