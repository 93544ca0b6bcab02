-- uses: resident_ages
SELECT personid, ageband, age_substring AS age FROM resident_ages
