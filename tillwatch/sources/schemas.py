"""Explicit schemas, so that reads skip schema inference and empty tables still have a schema."""

from tillwatch.vocabulary import HYBRID_FEATURES, STATUSES

_STATUS_SUMS_DDL = """approved BIGINT, denied BIGINT, failed BIGINT, reversed BIGINT,
    backend_reversed BIGINT, refunded BIGINT, total_count BIGINT"""

_VERDICT_DDL = """id BIGINT, merchant_id BIGINT, evaluated_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ,
    is_anomaly BOOLEAN, anomaly_score DECIMAL(6, 3), alert_level STRING"""

_MESSAGE_DDL = """delivery_key STRING, anomaly_id BIGINT, channel STRING, merchant_id BIGINT,
    ts TIMESTAMP_NTZ, alert_level STRING, anomaly_score DECIMAL(6, 3), subject STRING,
    body STRING"""

_DELIVERY_STEP_DDL = f"""{_MESSAGE_DDL}, step INT, command_id BIGINT, channel_no INT, outcome STRING,
    enqueued BOOLEAN, receipt_id BIGINT, error_message STRING, handled_at TIMESTAMP_NTZ,
    write_no BIGINT"""

_FILE_LINEAGE_DDL = "file_id BIGINT, line_no BIGINT, file_name STRING"

_TIMESTAMP_KEY_DDL = "merchant_id BIGINT, ts TIMESTAMP_NTZ"
_MINUTE_KEY_DDL = "merchant_id BIGINT, minute_ts TIMESTAMP_NTZ"


def _expand_template(template: str, names: tuple[str, ...]) -> str:
    return ", ".join(template.format(name) for name in names)


# Input tables provided by the platform.
INPUT_SCHEMAS = {
    "status_counts": """merchant_id BIGINT, ts TIMESTAMP_NTZ, status STRING, tx_count INT,
        received_at TIMESTAMP_NTZ""",
    "auth_code_counts": """merchant_id BIGINT, ts TIMESTAMP_NTZ, auth_code STRING, tx_count INT,
        received_at TIMESTAMP_NTZ""",
    "checkout_hours": """terminal_id BIGINT, business_day DATE, hour_label STRING, today INT,
        yesterday INT, same_day_last_week INT, avg_last_week DECIMAL(10, 2),
        avg_last_month DECIMAL(10, 2)""",
    "terminal_sales": """terminal_id BIGINT, ts TIMESTAMP_NTZ, sale_count INT,
        received_at TIMESTAMP_NTZ""",
    "daily_operations": """business_day DATE, entity STRING, product STRING, price_tier STRING,
        anticipation_method STRING, settlement_speed STRING, payment_method STRING,
        installments INT, amount_transacted DECIMAL(15, 2), quantity_transactions INT,
        quantity_of_merchants INT""",
    "hybrid_verdicts": f"""{_VERDICT_DDL}, triggered_rules STRING, z_scores STRING,
        iso_score DECIMAL(6, 3), counts STRING, notified_at TIMESTAMP_NTZ""",
    "ensemble_verdicts": f"{_VERDICT_DDL}, model_scores STRING, counts STRING",
    "notification_log": """id BIGINT, anomaly_id BIGINT, channel STRING, status STRING,
        sent_at TIMESTAMP_NTZ, error_message STRING""",
    "alert_commands": """command_id BIGINT, requested_at TIMESTAMP_NTZ, kind STRING,
        anomaly_id BIGINT, channels ARRAY<STRING>""",
    "delivery_receipts": """receipt_id BIGINT, anomaly_id BIGINT, channel STRING,
        received_at TIMESTAMP_NTZ, delivered BOOLEAN, error_message STRING""",
    "alert_outbox": """message_id BIGINT, anomaly_id BIGINT, channel STRING,
        queued_at TIMESTAMP_NTZ, state STRING""",
    "evaluation_requests": """request_id BIGINT, merchant_id BIGINT, received_at TIMESTAMP_NTZ,
        body STRING""",
    "landing_files": """file_id BIGINT, merchant_id BIGINT, file_name STRING, layout STRING,
        received_at TIMESTAMP_NTZ, csv_text STRING""",
}

# Extra columns that jobs set on rows they append to an input table. Null for all other rows.
_ADDED_COLUMNS = {
    "status_counts": _FILE_LINEAGE_DDL,
    "auth_code_counts": _FILE_LINEAGE_DDL,
    "checkout_hours": f"merchant_id BIGINT, {_FILE_LINEAGE_DDL}",
    "daily_operations": f"merchant_id BIGINT, {_FILE_LINEAGE_DDL}",
    "hybrid_verdicts": "mandatory_count INT, z_component DECIMAL(6, 3)",
    "ensemble_verdicts": "origin STRING, hybrid_id BIGINT, from_old_layout BOOLEAN",
    "notification_log": "message_id BIGINT, delivery_key STRING, step INT",
}

# Store tables. Unlisted tables, such as dashboard cards, use the schema of the written DataFrame.
STORE_SCHEMAS = {
    **INPUT_SCHEMAS,
    **{
        name: f"{INPUT_SCHEMAS[name]}, {extra_ddl}"
        for name, extra_ddl in _ADDED_COLUMNS.items()
    },
    "loaded_files": """file_id BIGINT, merchant_id BIGINT, file_name STRING, layout STRING,
        outcome STRING, first_bad_line INT""",
    "dropped_files": """file_id BIGINT, path STRING, merchant_id BIGINT, file_name STRING,
        layout STRING, received_at TIMESTAMP_NTZ, outcome STRING, first_bad_line BIGINT,
        bad_line_text STRING""",
    "pending_alerts": f"""id BIGINT, {_TIMESTAMP_KEY_DDL}, is_anomaly BOOLEAN, anomaly_score DECIMAL(6, 3),
        alert_level STRING, triggered_rules STRING, counts STRING, notified_at TIMESTAMP_NTZ""",
    "deliveries": _DELIVERY_STEP_DDL,
    "open_deliveries": _DELIVERY_STEP_DDL,
    "outbox": f"{_MESSAGE_DDL}, queued_at TIMESTAMP_NTZ",
    "settled_messages": """message_id BIGINT, anomaly_id BIGINT, channel STRING, outcome STRING,
        receipt_id BIGINT, error_message STRING, sent_at TIMESTAMP_NTZ""",
    "handled_alerts": """anomaly_id BIGINT, ts TIMESTAMP_NTZ, handled_at TIMESTAMP_NTZ,
        write_no BIGINT""",
    "acknowledgements": """command_id BIGINT, anomaly_id BIGINT, ts TIMESTAMP_NTZ,
        handled_at TIMESTAMP_NTZ, write_no BIGINT""",
    "marks": f"{_TIMESTAMP_KEY_DDL}, id BIGINT",
    "judged_times": _TIMESTAMP_KEY_DDL,
    "timestamp_sums": f"""{_TIMESTAMP_KEY_DDL}, other_status STRING,
        {_expand_template("{0}_sum BIGINT, {0}_reports BIGINT", (*STATUSES, "other"))}""",
    "feature_moments": """merchant_id BIGINT, day DATE, opens_day BOOLEAN, position INT,
        samples BIGINT, mean DOUBLE, deviation DOUBLE""",
    "monthly_moments": """merchant_id BIGINT, month DATE, position INT, samples BIGINT, mean DOUBLE,
        deviation DOUBLE, days ARRAY<STRUCT<day: DATE, samples: BIGINT>>""",
    "day_edges": f"{_TIMESTAMP_KEY_DDL}, {_expand_template('{} DOUBLE', (*STATUSES, 'total_mean'))}",
    "reservoir": f"{_TIMESTAMP_KEY_DDL}, day DATE, opens_day BOOLEAN, {_expand_template('{} DOUBLE', HYBRID_FEATURES)}",
    "minute_sums": f"{_MINUTE_KEY_DDL}, {_STATUS_SUMS_DDL}",
    "auth_sums": f"""{_MINUTE_KEY_DDL}, other_code STRING, low_codes BIGINT, high_codes BIGINT,
        total_auth BIGINT, auth_51 BIGINT, auth_59 BIGINT""",
    "minute_days": """merchant_id BIGINT, day DATE, last_minute TIMESTAMP_NTZ, minutes BINARY,
        samples BIGINT""",
    "command_errors": """command_id BIGINT, requested_at TIMESTAMP_NTZ, anomaly_id BIGINT,
        reason STRING""",
    "minute_totals": f"""merchant_id BIGINT, minute_ts TIMESTAMP_NTZ, {_STATUS_SUMS_DDL},
        batches INT, last_received_at TIMESTAMP_NTZ, minute_day DATE""",
    "closed_minutes": f"{_MINUTE_KEY_DDL}, {_STATUS_SUMS_DDL}",
    "closed_status_minutes": f"{_MINUTE_KEY_DDL}, total_count BIGINT, denial_rate DOUBLE",
    "closed_auth_minutes": f"""{_MINUTE_KEY_DDL}, distinct_auth_codes BIGINT, auth_51_rate DOUBLE,
        auth_59_rate DOUBLE""",
    "closed_through": "deadline BIGINT",
    "late_counts": f"{INPUT_SCHEMAS['status_counts']}, reason STRING",
    "unmatched_counts": f"{INPUT_SCHEMAS['status_counts']}, reason STRING",
    "unmatched_auth_counts": f"{INPUT_SCHEMAS['auth_code_counts']}, reason STRING",
    "late_sales": f"{INPUT_SCHEMAS['terminal_sales']}, reason STRING",
    "rolling_features": """merchant_id BIGINT, minute_ts TIMESTAMP_NTZ,
        denied_rolling_avg_60m DOUBLE, failed_rolling_avg_60m DOUBLE,
        reversed_rolling_avg_60m DOUBLE, rolling_denied_30m DOUBLE, rolling_failed_30m DOUBLE,
        rolling_total_30m DOUBLE, stddev_denied_30m DOUBLE, stddev_total_30m DOUBLE""",
    "minute_rates": """merchant_id BIGINT, minute_ts TIMESTAMP_NTZ, total_count BIGINT,
        denial_rate DOUBLE, has_auth BOOLEAN, distinct_auth_codes BIGINT, auth_51_rate DOUBLE,
        auth_59_rate DOUBLE""",
    "closed_hours": "terminal_id BIGINT, hour_ts TIMESTAMP_NTZ, sales BIGINT",
    "dropout_alarms": "terminal_id BIGINT, hour_ts TIMESTAMP_NTZ, expected_sales DECIMAL(20, 2)",
    "status_tallies": """merchant_id BIGINT, day DATE, ts TIMESTAMP_NTZ, status STRING,
        total BIGINT, reports BIGINT""",
    "daily_moments": """merchant_id BIGINT, day DATE, status STRING, revision BIGINT,
        weight BIGINT, value DOUBLE, scatter DOUBLE""",
    "status_baselines": """merchant_id BIGINT, status STRING, samples BIGINT, mean DOUBLE,
        std DOUBLE, q99 DOUBLE, revision BIGINT""",
    "answers": """request_id BIGINT, merchant_id BIGINT, ts_text STRING,
        triggered_rules ARRAY<STRING>, anomaly_score DECIMAL(6, 3), alert_level STRING,
        is_anomaly BOOLEAN""",
    "ensemble_minutes": """merchant_id BIGINT, minute_ts TIMESTAMP_NTZ, cycle_no INT,
        model_cycle INT, total_count BIGINT, isolation_forest DOUBLE, lof DOUBLE, ocsvm DOUBLE,
        autoencoder DOUBLE, score DOUBLE, warning_threshold DOUBLE, critical_threshold DOUBLE,
        alert_level STRING""",
    "checkout_report": """terminal_id BIGINT, business_day DATE, hour_label STRING, today INT,
        avg_last_month DECIMAL(10, 2), deviation_label STRING, anomaly_flag STRING""",
    "flagged_hours": """file_id BIGINT, line_no INT, hour_label STRING, today INT, yesterday INT,
        same_day_last_week INT, avg_last_week DECIMAL(10, 2), avg_last_month DECIMAL(10, 2),
        deviation_pct DECIMAL(16, 1), anomaly_flag STRING""",
    "sheet_anomalies": """file_id BIGINT, hour_label STRING, today INT,
        avg_last_month DECIMAL(10, 2), deviation_label STRING, anomaly_flag STRING""",
    "sheet_outages": """file_id BIGINT, first_hour INT, last_hour INT, hours INT,
        missed_sales DECIMAL(20, 2)""",
    "sheet_conclusions": """file_id BIGINT, merchant_id BIGINT, outcome STRING, rows_loaded BIGINT,
        spikes BIGINT, dropouts BIGINT, below_normal BIGINT, top_spike_label STRING,
        top_spike_pct DECIMAL(16, 1), outages BIGINT, missed_sales DECIMAL(20, 2),
        longest_outage_start INT, longest_outage_hours INT""",
}

# Maps each date-partitioned table to the column its partition date is derived from.
PARTITION_DATE_COLUMNS = {
    "status_counts": "ts",
    "auth_code_counts": "ts",
    "hybrid_verdicts": "ts",
    "ensemble_verdicts": "ts",
    "handled_alerts": "ts",
    "acknowledgements": "ts",
    "judged_times": "ts",
    "timestamp_sums": "ts",
    "day_edges": "ts",
    "minute_sums": "minute_ts",
    "auth_sums": "minute_ts",
    "feature_moments": "day",
    "reservoir": "day",
    "minute_days": "day",
    "status_tallies": "day",
    "deliveries": "handled_at",
    "notification_log": "sent_at",
    "settled_messages": "sent_at",
    "command_errors": "requested_at",
    "checkout_report": "business_day",
}

# Tables whose writes replace entire day partitions.
PARTITION_OVERWRITE_TABLES = (
    "feature_moments",
    "day_edges",
    "reservoir",
    "minute_days",
)

# Tables rebalanced by day on write, because an upstream shuffle leaves many days in every task.
SCATTERED = (
    *PARTITION_OVERWRITE_TABLES,
    "hybrid_verdicts",
    "ensemble_verdicts",
    "handled_alerts",
    "acknowledgements",
    "timestamp_sums",
    "minute_sums",
    "auth_sums",
    "status_tallies",
)
