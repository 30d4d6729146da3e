-- uses: probed_forecasts
SELECT * EXCLUDE (raised) FROM probed_forecasts WHERE raised IS NULL
