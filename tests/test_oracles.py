"""Each job over the stored tables equals its DuckDB statement of the result."""

from __future__ import annotations

import pytest

from gridcast.plans import forecast as fc
from gridcast.plans import history as hs
from gridcast.plans import load as ld
from gridcast.plans import periods as pr
from gridcast.plans import weather as wx
from gridcast.streaming import periods as s_periods
from gridcast.streaming import profile as s_profile
from gridcast.streaming import weather as s_weather
from tests.conftest import tables
from tests.oracle import compare

CASES = [
    (ld.read_load_files, ld.READ_LOAD_FILES_SQL),
    (ld.project_load, ld.PROJECT_LOAD_SQL),
    (ld.parse_load_timestamps, ld.PARSE_LOAD_TIMESTAMPS_SQL),
    (ld.drop_incomplete_load, ld.DROP_INCOMPLETE_LOAD_SQL),
    (ld.normalize_load_areas, ld.NORMALIZE_LOAD_AREAS_SQL),
    (ld.dedupe_readings, ld.DEDUPE_READINGS_SQL),
    (ld.clean_load_series, ld.CLEAN_LOAD_SERIES_SQL),
    (ld.add_load_calendar, ld.ADD_LOAD_CALENDAR_SQL),
    (ld.load_span, ld.LOAD_SPAN_SQL),
    (ld.quarantine_load_rows, ld.QUARANTINE_LOAD_ROWS_SQL),
    (ld.ignored_corrections, ld.IGNORED_CORRECTIONS_SQL),
    (ld.load_file_quality, ld.LOAD_FILE_QUALITY_SQL),
    (fc.weekly_profile, fc.WEEKLY_PROFILE_SQL),
    (fc.train_profile, fc.TRAIN_PROFILE_SQL),
    (fc.read_profile, fc.READ_PROFILE_SQL),
    (fc.write_profile, fc.WRITE_PROFILE_SQL),
    (fc.zone_hour_means, fc.ZONE_HOUR_MEANS_SQL),
    (fc.hour_means, fc.HOUR_MEANS_SQL),
    (fc.distinct_zones, fc.DISTINCT_ZONES_SQL),
    (fc.profile_gaps, fc.PROFILE_GAPS_SQL),
    (fc.missing_fallback_hours, fc.MISSING_FALLBACK_HOURS_SQL),
    (fc.forecast_grid, fc.FORECAST_GRID_SQL),
    (fc.lookup_profile, fc.LOOKUP_PROFILE_SQL),
    (fc.apply_fallbacks, fc.APPLY_FALLBACKS_SQL),
    (fc.forecast_tier_counts, fc.FORECAST_TIER_COUNTS_SQL),
    (fc.finish_forecast, fc.FINISH_FORECAST_SQL),
    (fc.predict_day, fc.PREDICT_DAY_SQL),
    (fc.predict_range, fc.PREDICT_RANGE_SQL),
    (fc.predict_listed_zones, fc.PREDICT_LISTED_ZONES_SQL),
    (fc.write_forecast, fc.WRITE_FORECAST_SQL),
    (fc.select_forecast_zones, fc.SELECT_FORECAST_ZONES_SQL),
    (fc.predict_requests, fc.PREDICT_REQUESTS_SQL),
    (fc.rejected_requests, fc.REJECTED_REQUESTS_SQL),
    (fc.forecast_accuracy, fc.FORECAST_ACCURACY_SQL),
    (wx.read_zone_coords, wx.READ_ZONE_COORDS_SQL),
    (wx.zone_coord_issues, wx.ZONE_COORD_ISSUES_SQL),
    (wx.match_sites, wx.MATCH_SITES_SQL),
    (wx.filter_weather_days, wx.FILTER_WEATHER_DAYS_SQL),
    (wx.filter_weather_month, wx.FILTER_WEATHER_MONTH_SQL),
    (wx.project_zone_weather, wx.PROJECT_ZONE_WEATHER_SQL),
    (wx.zone_weather, wx.ZONE_WEATHER_SQL),
    (wx.backfill_weather_job, wx.BACKFILL_WEATHER_SQL),
    (wx.backfill_weather_override, wx.BACKFILL_WEATHER_OVERRIDE_SQL),
    (wx.write_weather_extract, wx.WRITE_WEATHER_EXTRACT_SQL),
    (wx.zone_coverage, wx.ZONE_COVERAGE_SQL),
    (wx.zones_without_weather, wx.ZONES_WITHOUT_WEATHER_SQL),
    (wx.refresh_month_job, wx.REFRESH_MONTH_SQL),
    (wx.write_weather_month, wx.WRITE_WEATHER_MONTH_SQL),
    (wx.rebuild_weather_months, wx.REBUILD_WEATHER_MONTHS_SQL),
    (wx.derive_periods_from_months, wx.DERIVE_PERIODS_FROM_MONTHS_SQL),
    (wx.backfill_and_split, wx.BACKFILL_AND_SPLIT_SQL),
    (wx.point_weather_interpolated, wx.POINT_WEATHER_INTERPOLATED_SQL),
    (wx.weather_gap_report, wx.WEATHER_GAP_REPORT_SQL),
    (pr.scan_weather_export, pr.SCAN_WEATHER_EXPORT_SQL),
    (pr.detect_time_column, pr.DETECT_TIME_COLUMN_SQL),
    (pr.parse_export_timestamps, pr.PARSE_EXPORT_TIMESTAMPS_SQL),
    (pr.drop_untimed_export_rows, pr.DROP_UNTIMED_EXPORT_ROWS_SQL),
    (pr.add_routing_calendar, pr.ADD_ROUTING_CALENDAR_SQL),
    (pr.assign_weather_period, pr.ASSIGN_WEATHER_PERIOD_SQL),
    (pr.period_summary, pr.PERIOD_SUMMARY_SQL),
    (pr.unrouted_weather_rows, pr.UNROUTED_WEATHER_ROWS_SQL),
    (pr.split_weather_periods, pr.SPLIT_WEATHER_PERIODS_SQL),
    (pr.split_weather_periods_replace, pr.SPLIT_WEATHER_PERIODS_REPLACE_SQL),
    (pr.write_period_files, pr.WRITE_PERIOD_FILES_SQL),
    (hs.load_gaps, hs.LOAD_GAPS_SQL),
    (hs.system_peaks, hs.SYSTEM_PEAKS_SQL),
    (hs.hourly_zone_weather, hs.HOURLY_ZONE_WEATHER_SQL),
    (hs.load_with_weather, hs.LOAD_WITH_WEATHER_SQL),
    (hs.complete_load_series, hs.COMPLETE_LOAD_SERIES_SQL),
    (hs.suspect_readings, hs.SUSPECT_READINGS_SQL),
    (hs.replay_requests, hs.REPLAY_REQUESTS_SQL),
    (hs.station_agreement, hs.STATION_AGREEMENT_SQL),
    (s_profile.stream_train_profile, fc.WEEKLY_PROFILE_SQL),
    (s_weather.stream_zone_weather, wx.STREAM_ZONE_WEATHER_SQL),
    (s_periods.stream_period_split, pr.STREAM_PERIOD_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_job_equals_statement(spark, job, sql, table_set):
    d = tables(table_set)
    assert compare(job(spark, d), sql, d) is None


def test_sorted_extract_order(spark):
    d = tables("sf0.01")
    assert compare(wx.sort_zone_series(spark, d), wx.SORT_ZONE_SERIES_SQL, d, ordered=("zone", "timestamp")) is None
