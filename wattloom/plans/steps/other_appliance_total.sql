-- uses: capped_count
SELECT homeid, coalesce(sum(n_appliances), 0)::BIGINT AS num_other_appliances
FROM other_appliances JOIN capped_count USING (otherapplianceid)
WHERE homeid IS NOT NULL
GROUP BY homeid
