SELECT * FROM weather WHERE weather_type IN ('temperature', 'humidity', 'windspeed', 'conditions')
