SELECT homeid, location, starttime, endtime, income_band, hometype, equivalised_income, occupancy,
    urban_rural_class, urban_rural_name, build_era, smart_monitors, smart_automation, entry_floor, outdoor_space,
    outdoor_drying
FROM homes
