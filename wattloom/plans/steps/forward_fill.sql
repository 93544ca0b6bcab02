-- uses: enrich_readings
SELECT row_id, temperature, humidity, windspeed FROM enrich_readings WHERE split = 'train'
