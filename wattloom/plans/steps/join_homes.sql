SELECT * FROM readings LEFT JOIN homes USING (homeid)
