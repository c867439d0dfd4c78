"""Jobs paired with the DuckDB statements that restate them."""

from sharelens import jobs
from sharelens.plans import account_sql as a
from sharelens.plans import geo_sql as g
from sharelens.plans import profile_sql as p

CASES = {
    "geo_entropy_features": (jobs.geo_entropy_features, g.GEO_ENTROPY_FEATURES_SQL),
    "geo_entropy_report": (jobs.geo_entropy_report, g.GEO_ENTROPY_REPORT_SQL),
    "geo_flag_summary": (jobs.geo_flag_summary, g.GEO_FLAG_SUMMARY_SQL),
    "geo_score_top": (jobs.geo_score_top, g.GEO_SCORE_TOP_SQL),
    "geo_entropy_top": (jobs.geo_entropy_top, g.GEO_ENTROPY_TOP_SQL),
    "countries_per_user_counts": (jobs.countries_per_user_counts, g.COUNTRIES_PER_USER_COUNTS_SQL),
    "user_country_breakdown": (jobs.user_country_breakdown, g.USER_COUNTRY_BREAKDOWN_SQL),
    "dominant_daily_country": (jobs.dominant_daily_country, g.DOMINANT_DAILY_COUNTRY_SQL),
    "locate_countries": (jobs.locate_countries, g.LOCATE_COUNTRIES_SQL),
    "address_sharing_users": (jobs.address_sharing_users, g.ADDRESS_SHARING_USERS_SQL),
    "travel_legs": (jobs.travel_legs, g.TRAVEL_LEGS_SQL),
    "impossible_travel_report": (jobs.impossible_travel_report, g.IMPOSSIBLE_TRAVEL_REPORT_SQL),
    "registration_travel_gap": (jobs.registration_travel_gap, g.REGISTRATION_TRAVEL_GAP_SQL),
    "normalize_ip_addresses": (jobs.normalize_ip_addresses, g.NORMALIZE_IP_ADDRESSES_SQL),
    "unique_public_ips": (jobs.unique_public_ips, g.UNIQUE_PUBLIC_IPS_SQL),
    "uncached_ips": (jobs.uncached_ips, g.UNCACHED_IPS_SQL),
    "locate_cities": (jobs.locate_cities, g.LOCATE_CITIES_SQL),
    "event_type_counts": (jobs.event_type_counts, p.EVENT_TYPE_COUNTS_SQL),
    "daily_event_counts": (jobs.daily_event_counts, p.DAILY_EVENT_COUNTS_SQL),
    "failed_signin_reach": (jobs.failed_signin_reach, p.FAILED_SIGNIN_REACH_SQL),
    "top_failure_days": (jobs.top_failure_days, p.TOP_FAILURE_DAYS_SQL),
    "peak_failure_day_hours": (jobs.peak_failure_day_hours, p.PEAK_FAILURE_DAY_HOURS_SQL),
    "top_failure_users": (jobs.top_failure_users, p.TOP_FAILURE_USERS_SQL),
    "recovery_trend": (jobs.recovery_trend, p.RECOVERY_TREND_SQL),
    "user_lifecycle": (jobs.user_lifecycle, p.USER_LIFECYCLE_SQL),
    "ip_format_coverage": (jobs.ip_format_coverage, p.IP_FORMAT_COVERAGE_SQL),
    "ip_ratios": (jobs.ip_ratios, p.IP_RATIOS_SQL),
    "describe_ip_ratios": (jobs.describe_ip_ratios, p.DESCRIBE_IP_RATIOS_SQL),
    "rank_ip_users": (jobs.rank_ip_users, p.RANK_IP_USERS_SQL),
    "activity_by_hour": (jobs.activity_by_hour, p.ACTIVITY_BY_HOUR_SQL),
    "activity_by_weekday": (jobs.activity_by_weekday, p.ACTIVITY_BY_WEEKDAY_SQL),
    "ips_per_user": (jobs.ips_per_user, p.IPS_PER_USER_SQL),
    "ips_per_user_summary": (jobs.ips_per_user_summary, p.IPS_PER_USER_SUMMARY_SQL),
    "addresses_per_user_histogram": (jobs.addresses_per_user_histogram, p.ADDRESSES_PER_USER_HISTOGRAM_SQL),
    "events_per_user_box_stats": (jobs.events_per_user_box_stats, p.EVENTS_PER_USER_BOX_STATS_SQL),
    "devices_per_user_distribution": (jobs.devices_per_user_distribution, p.DEVICES_PER_USER_DISTRIBUTION_SQL),
    "exam_status_counts": (jobs.exam_status_counts, p.EXAM_STATUS_COUNTS_SQL),
    "registration_coordinates": (jobs.registration_coordinates, p.REGISTRATION_COORDINATES_SQL),
    "registration_centroid": (jobs.registration_centroid, p.REGISTRATION_CENTROID_SQL),
    "registration_density": (jobs.registration_density, p.REGISTRATION_DENSITY_SQL),
    "device_turnover": (jobs.device_turnover, p.DEVICE_TURNOVER_SQL),
    "high_turnover_users": (jobs.high_turnover_users, p.HIGH_TURNOVER_USERS_SQL),
    "many_device_users": (jobs.many_device_users, p.MANY_DEVICE_USERS_SQL),
    "session_activity_features": (jobs.session_activity_features, p.SESSION_ACTIVITY_FEATURES_SQL),
    "overlapping_exam_pairs": (jobs.overlapping_exam_pairs, p.OVERLAPPING_EXAM_PAIRS_SQL),
    "session_address_overlap": (jobs.session_address_overlap, p.SESSION_ADDRESS_OVERLAP_SQL),
    "concurrent_activity_report": (jobs.concurrent_activity_report, p.CONCURRENT_ACTIVITY_REPORT_SQL),
    "overlapping_user_footprint": (jobs.overlapping_user_footprint, p.OVERLAPPING_USER_FOOTPRINT_SQL),
    "overlap_many_device_count": (jobs.overlap_many_device_count, p.OVERLAP_MANY_DEVICE_COUNT_SQL),
    "clean_exam_sessions": (jobs.clean_exam_sessions, p.CLEAN_EXAM_SESSIONS_SQL),
    "clean_study_plans": (jobs.clean_study_plans, p.CLEAN_STUDY_PLANS_SQL),
    "score_jumps": (jobs.score_jumps, p.SCORE_JUMPS_SQL),
    "user_score_stats": (jobs.user_score_stats, p.USER_SCORE_STATS_SQL),
    "post_exam_activity_days": (jobs.post_exam_activity_days, p.POST_EXAM_ACTIVITY_DAYS_SQL),
    "handoff_risk_report": (jobs.handoff_risk_report, p.HANDOFF_RISK_REPORT_SQL),
    "handoff_report": (jobs.handoff_report, p.HANDOFF_REPORT_SQL),
    "zombie_report": (jobs.zombie_report, p.ZOMBIE_REPORT_SQL),
    "volatility_report": (jobs.volatility_report, p.VOLATILITY_REPORT_SQL),
    "handoff_health_check": (jobs.handoff_health_check, p.HANDOFF_HEALTH_CHECK_SQL),
    "rank_suspicious": (jobs.rank_suspicious, p.RANK_SUSPICIOUS_SQL),
    "read_geo_cache": (jobs.read_geo_cache, p.READ_GEO_CACHE_SQL),
    "geo_cache_summary": (jobs.geo_cache_summary, p.GEO_CACHE_SUMMARY_SQL),
    "decode_geo_responses": (jobs.decode_geo_responses, p.DECODE_GEO_RESPONSES_SQL),
    "peak_device_concurrency": (jobs.peak_device_concurrency, a.PEAK_DEVICE_CONCURRENCY_SQL),
    "password_reset_review": (jobs.password_reset_review, a.PASSWORD_RESET_REVIEW_SQL),
    "exam_identity_review": (jobs.exam_identity_review, a.EXAM_IDENTITY_REVIEW_SQL),
    "linked_account_groups": (jobs.linked_account_groups, a.LINKED_ACCOUNT_GROUPS_SQL),
    "people_per_account": (jobs.people_per_account, a.PEOPLE_PER_ACCOUNT_SQL),
    "user_day_features": (jobs.user_day_features, a.USER_DAY_FEATURES_SQL),
    "unexplained_post_exam_activity": (jobs.unexplained_post_exam_activity, a.UNEXPLAINED_POST_EXAM_ACTIVITY_SQL),
    "handoff_behaviour_shift": (jobs.handoff_behaviour_shift, a.HANDOFF_BEHAVIOUR_SHIFT_SQL),
    "signin_surge_accounts": (jobs.signin_surge_accounts, a.SIGNIN_SURGE_ACCOUNTS_SQL),
    "stream_country_clashes": (jobs.stream_country_clashes, a.STREAM_COUNTRY_CLASHES_SQL),
    "export_header_check": (jobs.export_header_check, p.EXPORT_HEADER_CHECK_SQL),
}
