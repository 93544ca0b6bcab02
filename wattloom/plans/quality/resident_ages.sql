WITH bands (place, band, age) AS (
    VALUES (1, '0-4', 2), (2, '5-9', 7), (3, '10-15', 12.5), (4, '16-19', 17.5), (5, '20-24', 22), (6, '65+', 70)
), readings_of_band AS (
    SELECT personid, homeid, ageband,
        (SELECT arg_min(age, place) FROM bands WHERE contains(ageband, band)) AS contained,
        (SELECT age FROM bands WHERE trim(ageband, ' ') = band) AS equal,
        CASE WHEN regexp_full_match(ageband, ' *\+?\d+ *- *\+?\d+ *') THEN (
            try_cast(split_part(ageband, '-', 1) AS BIGINT)::DOUBLE + try_cast(split_part(ageband, '-', 2) AS BIGINT)
        ) / 2 END AS midpoint
    FROM persons
)
SELECT personid, homeid, ageband, coalesce(contained, midpoint) AS age_substring,
    coalesce(equal, midpoint) AS age_exact, age_substring IS DISTINCT FROM age_exact AS differs
FROM readings_of_band
