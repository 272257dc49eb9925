"""DuckDB SQL for the expected results of the extracts."""

CITY_WARM_READINGS_SQL = """
SELECT reading_id, r.station_id, time_zone, observed_at, value_num
FROM readings r JOIN stations s ON s.station_id = r.station_id
WHERE s.city = 'Tarnip''s Reach' AND observed_at >= '2024-03-01' AND value_num > 0"""
