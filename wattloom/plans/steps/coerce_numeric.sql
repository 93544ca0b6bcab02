SELECT row_id, value,
    CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(value AS DOUBLE))
        THEN try_cast(value AS DOUBLE) END AS number
FROM weather
