-- uses: calibrate_series
SELECT * FROM calibrate_series
