"""Catalog descriptions for the published relations and their columns."""

# In order: source, staging view, daily table and trends table.
LAYER_DESCRIPTIONS = (
    "Raw hourly weather readings as the loader stored them, with all their gaps, repeats and error codes.",
    "The readings that have both their dates and a temperature within bounds, typed, trimmed and categorised.",
    "One row per location and collection date, with temperature statistics, conditions and a quality flag.",
    "Moving means, changes and trend labels for the well observed days of the last 90, as of the nightly run.",
)

COLUMN_DESCRIPTIONS = {
    "id": "The loader's number for the reading. It is meant to be unique, which the nightly checks test.",
    "station_id": "The station that measured.",
    "observation_date": "When the reading was measured, in UTC.",
    "temperature": "The temperature in °C as it was sent, which may be an error code.",
    "condition": "The weather in the provider's own words.",
    "fetch_date": "The date on which the reading was collected.",
    "created_at": "When the loader stored the row, in UTC.",
    "observation_timestamp": "When the reading was measured, in UTC.",
    "temperature_celsius": "The temperature in °C, rounded to two decimals.",
    "weather_condition": "The weather in the provider's words, without outer spaces.",
    "data_date": "The date of collection. Its readings often come from two calendar days.",
    "record_created_at": "When the loader stored the row, in UTC.",
    "observation_hour": "The hour of measurement, 0 to 23 in UTC.",
    "day_of_week": "The weekday of collection, from 0 for Sunday to 6 for Saturday.",
    "temperature_category": "Before rounding: freezing below 0, cold to 10, mild to 20, warm to 30, or hot.",
    "min_temperature": "The day's lowest temperature in °C.",
    "max_temperature": "The day's highest temperature in °C.",
    "avg_temperature": "The mean of the day's readings in °C.",
    "temperature_range": "The day's highest temperature less its lowest.",
    "temperature_std_dev": "The sample standard deviation of the day's readings; null if there is only one.",
    "total_observations": "The day's readings, repeats included.",
    "unique_hours_observed": "How many of the 24 clock hours have a reading.",
    "predominant_condition": "The day's most frequent condition; of equally frequent ones the first by code point.",
    "condition_changes": "The number of different conditions, not of changes from one to the next.",
    "freezing_hours": "Readings below 0 °C.",
    "cold_hours": "Readings from 0 to 10 °C.",
    "mild_hours": "Readings above 10 and up to 20 °C.",
    "warm_hours": "Readings above 20 and up to 30 °C.",
    "hot_hours": "Readings above 30 °C.",
    "day_type": "Whether the date is a weekday or on a weekend.",
    "daily_temperature_assessment": "By the mean: very_cold below 5, cold to 15, comfortable to 25, warm to 30, hot.",
    "data_quality_flag": "By the hours observed: complete from 20, good from 12, or incomplete.",
    "rolling_avg_7day": "The mean of the daily means of this and the six well observed days before; null with fewer.",
    "rolling_min_7day": "The mean of the daily lows of this and the six well observed days before; null with fewer.",
    "rolling_max_7day": "The mean of the daily highs of this and the six well observed days before; null with fewer.",
    "temp_change_daily": "The mean less that of the previous well observed day.",
    "temp_change_weekly": "The mean less that of seven well observed days before.",
    "daily_trend": "Warming or cooling if the daily change is beyond 3 degrees, or else stable.",
    "trend_vs_recent_average": "Above or below average if the mean is over 2 degrees from the moving one, or normal.",
}
