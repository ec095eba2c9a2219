"""Named jobs: each reads the tables of a data folder and returns one analysis as a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet`` (see :mod:`auditlens.sources.tables`), and uses the
analysis' default parameters. Nothing is computed until the caller acts on
the result, except for size checks, bounded fetches and the jobs that write: those
store their result below the session's checkpoint folder and return what was written.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import (access, accounts, cases, daily, exports, incidents as grouping, ingest, investigate, leavers, logins, logs,
                                 network, packets, profile, recovery, reviews, rhythm, seals, sessions, sketches, spread, trail)
from auditlens.plans import dashboard
from auditlens.session import prepare_session, scratch_path, shared_root
from auditlens.sources import tables as T


# Names the environment variable with the secret behind the tokens of review packets.
REVIEW_SECRET_ENV = "REVIEW_SECRET"


def _ev(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return T.audit_events(spark, data_dir)


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return T.log_lines(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return T.audit_raw(spark, data_dir)


# Profiling
def events_by_source(spark, data_dir): return profile.events_by_source(_ev(spark, data_dir))
def time_range(spark, data_dir): return profile.time_range(_ev(spark, data_dir))
def distinct_users(spark, data_dir): return profile.distinct_users(_ev(spark, data_dir))
def failure_rate_by_source(spark, data_dir): return profile.failure_rate_by_source(_ev(spark, data_dir))
def expected_volume(spark, data_dir): return rhythm.expected_volume(_ev(spark, data_dir))
def recover_event_times(spark, data_dir): return recovery.recover_event_times(_ev(spark, data_dir))
def hour_weekday_heatmap(spark, data_dir): return profile.hour_weekday_heatmap(_ev(spark, data_dir))
def user_hour_heatmap(spark, data_dir): return profile.user_hour_heatmap(_ev(spark, data_dir))
def timezone_census(spark, data_dir): return profile.timezone_census(_ev(spark, data_dir))
def source_systems(spark, data_dir): return profile.source_systems(_ev(spark, data_dir))
def details_key_census(spark, data_dir): return profile.details_key_census(_ev(spark, data_dir))


# Sign-ins
def failed_logins_by_ip(spark, data_dir): return logins.failed_logins_by_ip(_ev(spark, data_dir))
def failed_logins_by_user(spark, data_dir): return logins.failed_logins_by_user(_ev(spark, data_dir))
def failed_login_bursts(spark, data_dir): return logins.failed_login_bursts(_ev(spark, data_dir))
def off_hours_logins(spark, data_dir): return logins.off_hours_logins(_ev(spark, data_dir))
def off_hours_users(spark, data_dir): return logins.off_hours_users(_ev(spark, data_dir))
def weekend_events(spark, data_dir): return logins.weekend_events(_ev(spark, data_dir))
def weekend_users(spark, data_dir): return logins.weekend_users(_ev(spark, data_dir))
def failed_then_success(spark, data_dir): return logins.failed_then_success(_ev(spark, data_dir))
def account_sessions(spark, data_dir): return sessions.account_sessions(_ev(spark, data_dir))
def off_hours_sessions_by_role(spark, data_dir):
    return sessions.off_hours_sessions_by_role(_ev(spark, data_dir), T.staff_directory(spark, data_dir))
def export_from_new_address(spark, data_dir): return exports.export_from_new_address(_ev(spark, data_dir))
def new_address_after_absence(spark, data_dir): return access.new_address_after_absence(_ev(spark, data_dir))
def burst_then_breach(spark, data_dir): return logins.burst_then_breach(_ev(spark, data_dir))


# Data movement
def top_exports(spark, data_dir): return exports.top_exports(_ev(spark, data_dir))
def top_db_operations(spark, data_dir): return exports.top_db_operations(_ev(spark, data_dir))
def daily_exports(spark, data_dir): return exports.daily_exports(_ev(spark, data_dir))
def recurring_exports(spark, data_dir): return exports.recurring_exports(_ev(spark, data_dir))
def flatten_details(spark, data_dir): return exports.flatten_details(_ev(spark, data_dir))
def privileged_without_ticket(spark, data_dir): return exports.privileged_without_ticket(_ev(spark, data_dir))


# Addresses
def multi_ip_users(spark, data_dir): return network.multi_ip_users(_ev(spark, data_dir))
def rapid_ip_changes(spark, data_dir): return network.rapid_ip_changes(_ev(spark, data_dir))
def ip_fingerprint(spark, data_dir): return network.ip_fingerprint(_ev(spark, data_dir))
def external_ip_events(spark, data_dir): return network.external_ip_events(_ev(spark, data_dir))
def external_ips_by_user(spark, data_dir): return network.external_ips_by_user(_ev(spark, data_dir))
def shared_ip_account_groups(spark, data_dir): return network.shared_ip_account_groups(_ev(spark, data_dir))


def watchlist_events(spark, data_dir):
    return network.watchlist_events(_ev(spark, data_dir), T.ip_watchlist(spark, data_dir))


def network_at_event_time(spark, data_dir):
    return network.network_at_event_time(_ev(spark, data_dir), T.ip_assignments(spark, data_dir))


def intrusion_spread(spark, data_dir):
    return spread.intrusion_spread(_ev(spark, data_dir), T.ip_ranges(spark, data_dir))


def classify_ips(spark, data_dir):
    return network.classify_ips(_ev(spark, data_dir), T.ip_ranges(spark, data_dir))


def activity_by_location(spark, data_dir):
    return network.activity_by_location(_ev(spark, data_dir), T.ip_ranges(spark, data_dir))


def location_changes(spark, data_dir):
    return network.location_changes(_ev(spark, data_dir), T.ip_ranges(spark, data_dir))


# Accounts
def service_account_actions(spark, data_dir): return accounts.service_account_actions(_ev(spark, data_dir))
def service_account_misuse(spark, data_dir): return accounts.service_account_misuse(_ev(spark, data_dir))
def service_account_hours(spark, data_dir): return accounts.service_account_hours(_ev(spark, data_dir))
def ex_employee_events(spark, data_dir): return accounts.ex_employee_events(_ev(spark, data_dir))
def ex_employee_summary(spark, data_dir): return accounts.ex_employee_summary(_ev(spark, data_dir))
def user_profile(spark, data_dir): return accounts.user_profile(_ev(spark, data_dir))


def enrich_users(spark, data_dir):
    return accounts.enrich_users(_ev(spark, data_dir), T.staff_directory(spark, data_dir))


def admin_actions_by_non_admins(spark, data_dir):
    return accounts.admin_actions_by_non_admins(_ev(spark, data_dir), T.staff_directory(spark, data_dir))
def post_termination_activity(spark, data_dir):
    return accounts.post_termination_activity(_ev(spark, data_dir), T.staff_directory(spark, data_dir))


def account_review(spark, data_dir):
    return reviews.account_review(_ev(spark, data_dir), T.staff_directory(spark, data_dir))


def team_outliers(spark, data_dir):
    return reviews.team_outliers(_ev(spark, data_dir), T.staff_teams(spark, data_dir))


# Access without authentication, dormancy
def db_without_auth(spark, data_dir): return access.db_without_auth(_ev(spark, data_dir))
def deletes_without_auth(spark, data_dir): return access.deletes_without_auth(_ev(spark, data_dir))
def db_without_recent_auth(spark, data_dir): return access.db_without_recent_auth(_ev(spark, data_dir))
def dormant_then_active(spark, data_dir): return access.dormant_then_active(_ev(spark, data_dir))


# Investigation
def findings(spark, data_dir):
    return investigate.findings(_ev(spark, data_dir), T.ip_watchlist(spark, data_dir))


def persons_of_interest(spark, data_dir):
    return investigate.persons_of_interest(findings(spark, data_dir))


def incidents(spark, data_dir):
    return grouping.incidents(findings(spark, data_dir), _ev(spark, data_dir))


def timeline(spark, data_dir): return investigate.timeline(_ev(spark, data_dir))
def user_result_crosstab(spark, data_dir): return investigate.user_result_crosstab(_ev(spark, data_dir))
def crosstab_counts(spark, data_dir): return investigate.crosstab(_ev(spark, data_dir), "user_id", "source_system")
def anomaly_counters(spark, data_dir): return investigate.anomaly_counters(_ev(spark, data_dir))
def count_matching(spark, data_dir): return investigate.count_matching(_ev(spark, data_dir))
def flag_events(spark, data_dir): return investigate.flag_events(_ev(spark, data_dir))
def filter_events(spark, data_dir): return investigate.filter_events(_ev(spark, data_dir))


def review_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events as packets for outside review and return them.

    Tokens stay the same between runs that share the secret in ``REVIEW_SECRET``;
    without it every run has its own.
    """
    configured = os.environ.get(REVIEW_SECRET_ENV)
    secret = configured.encode() if configured else secrets.token_bytes(32)
    shared_root(spark)
    folder = scratch_path(spark, "review-packets")
    packets.write_packets(packets.review_packets(_ev(spark, data_dir), secret), folder)
    return packets.read_packets(spark, folder)


# Estimates
def approx_distinct_users_daily(spark, data_dir): return sketches.approx_distinct_users_daily(_ev(spark, data_dir))
def duration_percentiles(spark, data_dir): return sketches.duration_percentiles(_ev(spark, data_dir))
def heavy_hitter_ips(spark, data_dir): return sketches.heavy_hitter_ips(_ev(spark, data_dir))


# Ingest and time recovery
def reject_invalid_records(spark, data_dir): return ingest.reject_invalid_records(_raw(spark, data_dir))
def normalize_timestamps(spark, data_dir): return ingest.normalize_timestamps(_raw(spark, data_dir))
def timestamp_mismatches(spark, data_dir): return ingest.timestamp_mismatches(_ev(spark, data_dir))
def load_reconciliation(spark, data_dir): return ingest.load_reconciliation(_raw(spark, data_dir), _ev(spark, data_dir))


def audit_trail_gaps(spark, data_dir): return trail.audit_trail_gaps(_ev(spark, data_dir), _raw(spark, data_dir))


def conflicting_records(spark, data_dir): return trail.conflicting_records(_ev(spark, data_dir), _raw(spark, data_dir))


def restore_events_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event table from the log streams in a fresh folder, unreadable lines beside it, and return it."""
    shared_root(spark)
    return trail.restore_events(_logs(spark, data_dir), scratch_path(spark, "restored-events"))


def load_audit_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw batch into a fresh table, with its rejects beside it, and return the rows it added."""
    shared_root(spark)
    folder = scratch_path(spark, "load")
    events = os.path.join(folder, "events")
    ingest.load_batch(_raw(spark, data_dir), _ev(spark, data_dir), events, os.path.join(folder, "rejected"))
    return ingest.read_stored(spark, events)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored events per day, load the raw batch, bring the days it added to up to date, and return the summary."""
    shared_root(spark)
    folder = scratch_path(spark, "daily-summary")
    summary, added = os.path.join(folder, "summary"), os.path.join(folder, "events")
    stored = _ev(spark, data_dir)
    daily.refresh_summary(stored, summary)
    ingest.load_batch(_raw(spark, data_dir), stored, added, os.path.join(folder, "rejected"))
    daily.refresh_summary(stored.unionByName(ingest.read_stored(spark, added)), summary)
    return daily.read_summary(spark, summary)


def seal_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal the stored events, check them once against the written seals, and return the seals."""
    shared_root(spark)
    path = scratch_path(spark, "seals")
    seals.write_seals(_ev(spark, data_dir), path)
    written = spark.read.parquet(path)
    changed = seals.first_changed_day(_ev(spark, data_dir), written)
    if changed:
        raise RuntimeError(f"events of {changed} changed while they were sealed")
    return written


def case_access_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write who used which case file, in folders by case, and return it."""
    shared_root(spark)
    path = scratch_path(spark, "case-history")
    cases.write_history(cases.case_access_history(_ev(spark, data_dir), T.staff_directory(spark, data_dir)), path)
    return cases.read_history(spark, path)


def accounts_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return leavers.accounts_to_close(T.staff_directory(spark, data_dir), T.staff_teams(spark, data_dir), _ev(spark, data_dir))


def publish_log_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored events as log streams and return the written entries."""
    shared_root(spark)
    folder = scratch_path(spark, "log-streams")
    ingest.write_log_streams(ingest.to_log_lines(_ev(spark, data_dir)), folder)
    return spark.read.schema(T.LOG_SCHEMA).parquet(folder).select(*T.LOG_COLUMNS)


# Dashboard
def scoped_events(spark, data_dir): return dashboard.scoped_events(_ev(spark, data_dir))
def source_share(spark, data_dir): return dashboard.source_share(dashboard.scope(_ev(spark, data_dir)))
def hourly_volume(spark, data_dir): return dashboard.hourly_volume(dashboard.scope(_ev(spark, data_dir)))
def result_breakdown(spark, data_dir): return dashboard.result_breakdown(dashboard.scope(_ev(spark, data_dir)))
def top_users(spark, data_dir): return dashboard.top_users(dashboard.scope(_ev(spark, data_dir)))
def off_hours_panel(spark, data_dir): return dashboard.off_hours_panel(dashboard.scope(_ev(spark, data_dir)))
def top_data_movements(spark, data_dir): return dashboard.top_data_movements(dashboard.scope(_ev(spark, data_dir)))
def external_ip_panel(spark, data_dir): return dashboard.external_ip_panel(dashboard.scope(_ev(spark, data_dir)))
def failed_login_panel(spark, data_dir): return dashboard.failed_login_panel(dashboard.scope(_ev(spark, data_dir)))


def dashboard_snapshot(spark, data_dir):
    return dashboard.dashboard_snapshot(_ev(spark, data_dir), _logs(spark, data_dir))


# Log search
def latest_logs(spark, data_dir): return logs.latest_logs(_logs(spark, data_dir))
def select_streams(spark, data_dir): return logs.select_streams(_logs(spark, data_dir))
def match_streams(spark, data_dir): return logs.match_streams(_logs(spark, data_dir))
def line_contains(spark, data_dir): return logs.line_contains(_logs(spark, data_dir))
def extract_fields(spark, data_dir): return logs.extract_fields(_logs(spark, data_dir))
def where_fields(spark, data_dir): return logs.where_fields(_logs(spark, data_dir))
def where_number(spark, data_dir): return logs.where_number(_logs(spark, data_dir))
def count_over_time(spark, data_dir): return logs.count_over_time(_logs(spark, data_dir))
def login_outcome_series(spark, data_dir): return logs.login_outcome_series(_logs(spark, data_dir))
