"""Report queries that run on the silver-layer history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from velolake.analytics import availability, ebikes, stress, usage, weather
from velolake.plans.hourly import History, latest_station_locations
from velolake.session import new_scratch_path
from velolake.sources import files
from velolake.sources.feeds import WEATHER


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals and turnover for each station-hour."""
    return usage.hourly_flow(History(spark, data_dir).hours)


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's daily stock and turnover, compared with its trailing week."""
    return usage.daily_summary(History(spark, data_dir).hours)


def network_hourly_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly network-wide counts of docked and in-use bikes."""
    return usage.network_stock(History(spark, data_dir).hours)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard cube: measures by weather, day type and hour, with subtotals."""
    history = History(spark, data_dir)
    measures_df = usage.dashboard_measures(history.hours, history.weather)
    return files.replace_parquet(measures_df, new_scratch_path(spark, "dashboard_cube"))


def occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate occupancy quantiles by weather class and hour of day."""
    history = History(spark, data_dir)
    return usage.approx_occupancy_quantiles(history.hours, history.weather)


def commute_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station by whether commuters start or end their trips there."""
    return usage.commute_roles(History(spark, data_dir).hours)


def turnover_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose turnover is an outlier relative to the station's baseline."""
    return usage.find_turnover_outliers(History(spark, data_dir).hours)


def weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each station observation to the latest weather in the preceding three hours."""
    history = History(spark, data_dir)
    return weather.weather_at_observations(history.readings, history.silver(WEATHER))


def weather_demand_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utilization and departures by weather condition."""
    history = History(spark, data_dir)
    return weather.demand_by_condition(history.hours, history.weather)


def temperature_wind_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures by 5-degree temperature bin and 2 m/s wind speed bin."""
    history = History(spark, data_dir)
    return weather.demand_by_bands(history.hours, history.weather)


def commute_peak_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of adverse weather on peak, off-peak and weekend demand."""
    history = History(spark, data_dir)
    return weather.demand_by_period(history.hours, history.weather)


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fair-weather departures each station retains in adverse weather."""
    history = History(spark, data_dir)
    return weather.station_sensitivity(history.hours, history.weather)


def adverse_onset_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and baseline departures in the hours around the onset of adverse weather."""
    history = History(spark, data_dir)
    return weather.onset_response(history.hours, history.weather)


def weather_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate demand with temperature and wind speed at lags of up to six hours."""
    history = History(spark, data_dir)
    return weather.lag_correlation(history.hours, history.weather)


def ebike_weather_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock and departures for both bike types by weather class."""
    history = History(spark, data_dir)
    return ebikes.weather_mix(history.hours, history.weather)


def ebike_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and trailing 7-day e-bike share of docked bikes."""
    return ebikes.share_trend(History(spark, data_dir).hours)


def ebike_station_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rider preference for e-bikes at each station when both types are available."""
    return ebikes.station_preference(History(spark, data_dir).hours)


def ebike_weather_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate e-bike weather resilience relative to standard bikes, with a standard error."""
    history = History(spark, data_dir)
    return ebikes.weather_resilience(history.hours, history.weather)


def station_stress_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 stations most in need of rebalancing."""
    history = History(spark, data_dir)
    return stress.hotspots(history.hours, latest_station_locations(history.readings))


def hourly_stress_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 emptiest and 10 fullest stations for each hour of the day."""
    return stress.top_stressed_stations_by_hour(History(spark, data_dir).hours)


def stress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period in which a station was empty or full."""
    return stress.find_stress_episodes(History(spark, data_dir).hours)


def stress_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for empty and full episodes."""
    return stress.recovery_curve(
        stress.find_stress_episodes(History(spark, data_dir).hours)
    )


def out_of_service_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's out-of-service docks and the hours in which they blocked returns."""
    return stress.broken_docks(History(spark, data_dir).hours)


def lost_hires_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hires each station lost while it was empty."""
    return stress.estimate_lost_hires(History(spark, data_dir).hours)


def station_resize_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare station stress and turnover before and after a change in dock capacity."""
    return stress.resize_effects(History(spark, data_dir).hours)


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds spent empty and full per station and day."""
    return availability.time_in_state(History(spark, data_dir).readings)


def starved_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of starved stations and merge them to count over longer periods."""
    sketches_df = availability.build_starvation_sketches(
        History(spark, data_dir).readings
    )
    stored_sketches_df = files.replace_parquet(
        sketches_df, new_scratch_path(spark, "starvation_sketches")
    )
    return availability.count_starved_stations(stored_sketches_df)
