WITH {weather}
SELECT year, week, state, temp_mean, rainfall_sum FROM wx_weekly
