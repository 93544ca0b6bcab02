SELECT CASE WHEN regexp_full_match(COLUMNS(*)::VARCHAR, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(COLUMNS(*) AS DOUBLE)) THEN try_cast(COLUMNS(*) AS DOUBLE) END
FROM rooms
