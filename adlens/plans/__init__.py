"""Jobs: each reads the tables of a table folder and returns its report.

A job function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``ad_log.parquet``, ``raw_log.parquet``, ...). Jobs
that write output put it under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from adlens.plans import apps, estimates, funnels, ingest, profiles, regions

# Read-only reports over a table folder, by name.
REPORTS = {
    "region_funnel": funnels.region_funnel,
    "region_funnel_first_match": funnels.region_funnel_first_match,
    "region_funnel_by_day": funnels.region_funnel_by_day,
    "funnel_by_channel": funnels.funnel_by_channel,
    "region_counts": regions.region_counts,
    "region_counts_raw": regions.region_counts_raw,
    "province_count": regions.province_count,
    "sort_region_counts": regions.sort_region_counts,
    "number_cities": regions.number_cities,
    "city_numbering_report": regions.city_numbering_report,
    "raw_log_rejects_by_file": ingest.raw_log_rejects_by_file,
    "late_lines_by_file": ingest.late_lines_by_file,
    "load_app_dict": apps.load_app_dict,
    "app_requests": apps.app_requests,
    "app_funnel": apps.app_funnel,
    "geo_unresolved_locations": profiles.geo_unresolved_locations,
    "user_tag_profiles": profiles.user_tag_profiles,
    "distinct_users_by_region": estimates.distinct_users_by_region,
    "approx_distinct_users_by_region": estimates.approx_distinct_users_by_region,
    "approx_top_keywords": estimates.approx_top_keywords,
    "top_keywords_by_province": estimates.top_keywords_by_province,
}
