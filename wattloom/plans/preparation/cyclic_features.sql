-- uses: enriched_numbers, stacked_rows, text_indicators
SELECT enriched_numbers.*,
    coalesce(sin(2 * pi() * hour(timestamp_local) / 24), 0) AS hour_sin,
    coalesce(cos(2 * pi() * hour(timestamp_local) / 24), 0) AS hour_cos,
    coalesce(sin(2 * pi() * month(timestamp_local) / 12), 0) AS month_sin,
    coalesce(cos(2 * pi() * month(timestamp_local) / 12), 0) AS month_cos,
    all_indicators[:22] AS indicators, total_consumption_wh
FROM enriched_numbers JOIN stacked_rows USING (split, row_id) JOIN text_indicators USING (split, row_id)
