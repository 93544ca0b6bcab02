SELECT otherapplianceid, number,
    CASE WHEN regexp_full_match(replace(number, '+', ''), ' *-?\d+ *')
        THEN try_cast(replace(number, '+', '') AS BIGINT) END AS n_appliances
FROM other_appliances
