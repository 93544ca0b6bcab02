SELECT homeid, coalesce(sum(number) FILTER (powertype = 'electric'), 0)::BIGINT AS num_electric_appliances
FROM appliances
WHERE homeid IS NOT NULL
GROUP BY homeid
