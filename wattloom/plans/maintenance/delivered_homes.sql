-- uses: accepted_lines, declared_fields
SELECT file_name, line_no,
    max(whole) FILTER (column_name = 'homeid') AS homeid,
    max(text) FILTER (column_name = 'location') AS location,
    max(whole) FILTER (column_name = 'residents') AS residents,
    max(text) FILTER (column_name = 'starttime') AS starttime,
    max(text) FILTER (column_name = 'endtime') AS endtime,
    max(text) FILTER (column_name = 'income_band') AS income_band,
    max(text) FILTER (column_name = 'hometype') AS hometype,
    max(text) FILTER (column_name = 'equivalised_income') AS equivalised_income,
    max(text) FILTER (column_name = 'occupancy') AS occupancy,
    max(text) FILTER (column_name = 'urban_rural_class') AS urban_rural_class,
    max(text) FILTER (column_name = 'urban_rural_name') AS urban_rural_name,
    max(text) FILTER (column_name = 'build_era') AS build_era,
    max(text) FILTER (column_name = 'smart_monitors') AS smart_monitors,
    max(text) FILTER (column_name = 'smart_automation') AS smart_automation,
    max(whole) FILTER (column_name = 'occupied_days') AS occupied_days,
    max(whole) FILTER (column_name = 'occupied_nights') AS occupied_nights,
    max(text) FILTER (column_name = 'entry_floor') AS entry_floor,
    max(text) FILTER (column_name = 'outdoor_space') AS outdoor_space,
    max(text) FILTER (column_name = 'outdoor_drying') AS outdoor_drying
FROM accepted_lines LEFT JOIN declared_fields USING (dataset, file_name, line_no)
WHERE dataset = 'homes'
GROUP BY ALL
