SELECT homeid, count(personid) AS num_residents FROM persons WHERE homeid IS NOT NULL GROUP BY homeid
