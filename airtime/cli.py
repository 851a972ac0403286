"""Command line: run one job over a folder of raw tables.

    python -m airtime.cli JOB TABLES_DIR [--out FOLDER] [--show N]

The job's result is written as Parquet to ``--out`` when given, else the
first ``--show`` rows are printed.  ``JOBS`` names every runnable job."""

from __future__ import annotations

import argparse

from airtime.plans import configs, payloads, refresh, reports, rollups, spots, streams, uploads
from airtime.session import build_session

JOBS = {
    "read_configs": configs.read_configs,
    "apply_config_changes": configs.apply_config_changes,
    "stream_config_changes": streams.stream_config_changes,
    "apply_config_resets": configs.apply_config_resets,
    "layouts_as_of": configs.layouts_as_of,
    "resolve_layouts": configs.resolve_layouts,
    "backfill_modules": configs.backfill_modules,
    "visible_modules": configs.visible_modules,
    "audit_configs": configs.audit_configs,
    "select_metrics": configs.select_metrics,
    "rejected_config_changes": configs.rejected_config_changes,
    "clean_spot_logs": spots.clean_spot_logs,
    "clean_measures": spots.clean_measures,
    "normalize_dates": spots.normalize_dates,
    "add_weekday": spots.add_weekday,
    "spot_quality_audit": spots.spot_quality_audit,
    "repeated_spot_report": spots.repeated_spot_report,
    "spot_extract": spots.spot_extract,
    "upsert_spot_versions": spots.upsert_spot_versions,
    "monthly_billing_check": spots.monthly_billing_check,
    "spot_extract_all_tenants": spots.spot_extract_all_tenants,
    "month_comparison": spots.month_comparison,
    "name_corrections": spots.name_corrections,
    "spot_row_documents": spots.spot_row_documents,
    "response_drivers": spots.response_drivers,
    "upload_spot_versions": spots.upload_spot_versions,
    "period_ready_views": spots.period_ready_views,
    "late_arrival_report": spots.late_arrival_report,
    "stream_spot_ingest": streams.stream_spot_ingest,
    "stream_daily_rollups": streams.stream_daily_rollups,
    "read_spot_csv_rows": uploads.read_spot_csv_rows,
    "ingest_spot_uploads": uploads.ingest_spot_uploads,
    "upload_record_audit": uploads.upload_record_audit,
    "upload_rollups": uploads.upload_rollups,
    "kpi_totals": rollups.kpi_totals,
    "date_bounds": rollups.date_bounds,
    "channel_report": rollups.channel_report,
    "creative_report": rollups.creative_report,
    "daypart_report": rollups.daypart_report,
    "weekday_report": rollups.weekday_report,
    "channel_daypart_report": rollups.channel_daypart_report,
    "channel_creative_report": rollups.channel_creative_report,
    "daily_totals": rollups.daily_totals,
    "all_rollups": rollups.all_rollups,
    "period_summary": rollups.period_summary,
    "report_flags": rollups.report_flags,
    "unattributed_share": rollups.unattributed_share,
    "daily_as_spots": rollups.daily_as_spots,
    "kpi_ratios": rollups.kpi_ratios,
    "scaled_breakdowns": rollups.scaled_breakdowns,
    "metric_max": rollups.metric_max,
    "heat_scores": rollups.heat_scores,
    "rank_by_metric": rollups.rank_by_metric,
    "calendar_order": rollups.calendar_order,
    "top_creatives": rollups.top_creatives,
    "hidden_creative_share": rollups.hidden_creative_share,
    "tenant_freshness": rollups.tenant_freshness,
    "creative_wearout": rollups.creative_wearout,
    "station_benchmarks": rollups.station_benchmarks,
    "station_daypart_grid": rollups.station_daypart_grid,
    "roas_bands": rollups.roas_bands,
    "format_report": rollups.format_report,
    "channel_roas_ranking": rollups.channel_roas_ranking,
    "kpi_cards": reports.kpi_cards,
    "daily_chart_series": reports.daily_chart_series,
    "configured_report": reports.configured_report,
    "displayed_dashboard": reports.displayed_dashboard,
    "reports_as_served": reports.reports_as_served,
    "payload_configured_report": reports.payload_configured_report,
    "load_report_payloads": payloads.load_report_payloads,
    "weekday_from_daily": payloads.weekday_from_daily,
    "payload_audit": payloads.payload_audit,
    "payload_reconciliation": payloads.payload_reconciliation,
    "tenant_report_documents": payloads.tenant_report_documents,
    "refresh_rollup_views": refresh.refresh_rollup_views,
    "incremental_rollup_refresh": refresh.incremental_rollup_refresh,
    "refresh_stored_views": refresh.refresh_stored_views,
    "nightly_report_refresh": refresh.nightly_report_refresh,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one report job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    args = parser.parse_args(argv)
    spark = build_session(f"airtime-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
