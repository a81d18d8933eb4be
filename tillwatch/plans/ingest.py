"""Validate and load the pending CSV files in ``landing_files``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import ingest
from tillwatch.plans.baselines import STATUS_BASELINES_SQL
from tillwatch.sources.landing import LAYOUTS
from tillwatch.sources.store import Store

# Shared CTEs: split files into lines and fields, find errors, and keep records from valid files.
CSV_PARSING_CTES = r"""
layouts(layout, control, kinds) AS (VALUES
    ('status', 3, ['time', '20', 'int']),
    ('auth', 3, ['time', '20', 'int']),
    ('checkout', 2, ['10', 'int', 'int', 'int', 'mean', 'mean']),
    ('operations', 9, ['day', '10', '50', '50', '50', '50', '50', 'int', 'money', 'int', 'int'])),
file_lines AS MATERIALIZED (
    SELECT *, CASE WHEN len(string_split(line_text, '"')) % 2 = 1 THEN list_transform(
                  regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1),
                  lambda x: nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')) END AS f
    FROM (SELECT file_id, merchant_id, file_name, layout,
                 generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line_text
          FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '\r?\n$', ''), '\r?\n')
                          AS parts
                FROM landing_files))),
records AS (FROM file_lines JOIN layouts USING (layout) WHERE line_no > 1),
faults AS MATERIALIZED (
    SELECT file_id, line_no, 'field_count' AS reason, NULL::INT AS field_no, line_text
    FROM records WHERE len(f) IS DISTINCT FROM len(kinds)
    UNION ALL
    SELECT file_id, line_no, if(TRY_CAST(kind AS INT) IS NULL, 'bad_value', 'too_long'),
           field_no::INT, line_text
    FROM (SELECT *, trim(field, ' ') AS v
          FROM (SELECT file_id, line_no, line_text, unnest(f) AS field, unnest(kinds) AS kind,
                       generate_subscripts(f, 1) AS field_no
                FROM records WHERE len(f) = len(kinds)))
    WHERE field IS NOT NULL AND NOT coalesce(CASE kind
        WHEN 'int' THEN regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS INT) IS NOT NULL
        WHEN 'mean' THEN regexp_full_match(v, '[+-]?\d+(\.\d+)?')
                         AND TRY_CAST(v AS DECIMAL(10, 2)) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(v, '[+-]?\d+(\.\d+)?')
                          AND TRY_CAST(v AS DECIMAL(15, 2)) IS NOT NULL
        WHEN 'day' THEN strftime(try_strptime(v, '%Y-%m-%d'), '%Y-%m-%d') = v
        WHEN 'time' THEN strftime(try_strptime(v, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = v
        ELSE length(field) <= TRY_CAST(kind AS INT) END, false)
    QUALIFY field_no = min(field_no) OVER (PARTITION BY file_id, line_no)),
accepted AS MATERIALIZED (FROM records ANTI JOIN faults USING (file_id))"""


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the malformed lines that would abort a load to a quarantine table."""
    return ingest.quarantine_bad_lines(Store.fresh(spark, data_dir))


QUARANTINE_CSV_RECORDS_SQL = f"WITH {CSV_PARSING_CTES} FROM faults"


def bulk_load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four input tables from the landing files and return a per-file load report."""
    return ingest.reload_inputs(Store.fresh(spark, data_dir))


BULK_LOAD_INPUTS_SQL = f"""
WITH {CSV_PARSING_CTES}
SELECT file_id, layout,
       CASE WHEN kinds IS NULL THEN 'unknown_layout' WHEN first_bad_line > 0 THEN 'rejected'
            ELSE 'loaded' END AS outcome,
       first_bad_line, coalesce(loaded, 0) AS rows_loaded,
       coalesce(total, 0)::DECIMAL(25, 2) AS control_total
FROM landing_files LEFT JOIN layouts USING (layout)
LEFT JOIN (SELECT file_id, min(line_no) AS first_bad_line FROM faults GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS loaded, sum(f[control]::DECIMAL(15, 2)) AS total
           FROM accepted GROUP BY 1) USING (file_id)"""


def stack_checkout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid checkout files to one table, recording each row's source file and line."""
    store = Store.fresh(spark, data_dir)
    ingest.load_new_files(store, layouts=("checkout",))
    field_names = (field.name for field in LAYOUTS["checkout"].fields)
    appended_df = store.table("checkout_hours").added()
    return appended_df.selectExpr(
        "file_id", "int(line_no) line_no", "merchant_id", "file_name", *field_names
    )


STACK_CHECKOUT_FILES_SQL = f"""
WITH {CSV_PARSING_CTES}
SELECT file_id, line_no, merchant_id, file_name, f[1] AS hour_label, f[2]::INT AS today,
       f[3]::INT AS yesterday, f[4]::INT AS same_day_last_week,
       f[5]::DECIMAL(10, 2) AS avg_last_week, f[6]::DECIMAL(10, 2) AS avg_last_month
FROM accepted WHERE layout = 'checkout'"""


def fit_baselines_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit status baselines directly from historical CSV files and save them."""
    return ingest.learn_baselines_from_files(Store.fresh(spark, data_dir))


FIT_BASELINES_FROM_CSV_SQL = rf"""
WITH {CSV_PARSING_CTES},
named AS (
    SELECT merchant_id, trim(f[list_position(header, 'timestamp')], ' ') AS written_ts,
           f[list_position(header, 'status')] AS status,
           trim(f[list_position(header, 'count')], ' ') AS written_count
    FROM records
    JOIN (SELECT file_id, f AS header FROM file_lines WHERE line_no = 1) USING (file_id)
    WHERE layout = 'status' AND len(f) = len(header)),
status_counts AS (
    SELECT merchant_id, try_strptime(written_ts, '%Y-%m-%d %H:%M:%S') AS ts, status,
           TRY_CAST(written_count AS INT) AS tx_count
    FROM named WHERE length(written_ts) = 19 AND regexp_full_match(written_count, '[+-]?\d+'))
FROM ({STATUS_BASELINES_SQL})"""
