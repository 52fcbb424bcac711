"""Queries over the raw upload rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import uploads
from martkit.tables import UPLOAD_CELL_COLUMNS, read_table


def rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload rows under English column names, values unchanged."""
    return uploads.rename_upload_columns(read_table(spark, sf_dir, "trade_upload"))


def csv_scan_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upload rows bound by position to the declared order schema."""
    return uploads.parse_order_cells(read_table(spark, sf_dir, "trade_upload"))


def csv_scan_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The type every upload column's values fit."""
    return uploads.infer_text_types(read_table(spark, sf_dir, "trade_upload"), UPLOAD_CELL_COLUMNS)


def upload_resend_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-uploaded order files compared line by line with their first copy."""
    return uploads.resend_summary(read_table(spark, sf_dir, "trade_upload"))


def upload_file_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per uploaded file, repeated header lines and cells that fail to parse, per field."""
    return uploads.file_quality(read_table(spark, sf_dir, "trade_upload"))


# Reference SQL (DuckDB dialect) for the queries above.

RENAME_COLUMNS_SQL = """
SELECT jumun_id AS order_id, gogaek_id AS customer_id, jusik AS stock_id,
       georae_jongryu AS trade_type, jumunryang AS quantity, jumun_ilsi AS order_datetime,
       file_name, line_no
FROM trade_upload"""

CSV_SCAN_TYPED_SQL = """
SELECT
  CASE WHEN regexp_full_match(jumun_id, '[+-]?[0-9]+') THEN TRY_CAST(jumun_id AS BIGINT) END AS order_id,
  CASE WHEN regexp_full_match(gogaek_id, '[+-]?[0-9]+') THEN TRY_CAST(gogaek_id AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match(jusik, '[+-]?[0-9]+') THEN TRY_CAST(jusik AS INTEGER) END AS stock_id,
  NULLIF(georae_jongryu, '') AS trade_type,
  CASE WHEN regexp_full_match(jumunryang, '[+-]?[0-9]+') THEN TRY_CAST(jumunryang AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(jumun_ilsi, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(jumun_ilsi, '%Y-%m-%d %H:%M') END AS order_datetime,
  file_name, line_no
FROM trade_upload"""


def _inferred_type_sql(column: str) -> str:
    x = f"NULLIF({column}, '')"
    n = f"COUNT({x})"
    integral = f"regexp_full_match({x}, '[+-]?[0-9]+')"
    return f"""
SELECT '{column}' AS "column", CASE
  WHEN {n} = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE {integral} AND TRY_CAST({x} AS BIGINT) BETWEEN -2147483648 AND 2147483647) = {n} THEN 'int'
  WHEN COUNT(*) FILTER (WHERE {integral} AND TRY_CAST({x} AS BIGINT) IS NOT NULL) = {n} THEN 'bigint'
  WHEN COUNT(*) FILTER (WHERE regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) = {n} THEN 'double'
  WHEN COUNT(*) FILTER (WHERE regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
       AND COALESCE(TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME({x}, '%Y-%m-%d %H:%M')) IS NOT NULL) = {n}
       THEN 'timestamp'
  ELSE 'string' END AS data_type
FROM trade_upload"""


CSV_SCAN_INFERRED_SQL = "\nUNION ALL".join(_inferred_type_sql(c) for c in UPLOAD_CELL_COLUMNS)

UPLOAD_RESEND_SUMMARY_SQL = """
WITH r AS (
  SELECT left(file_name, length(file_name) - 11) || '.csv' AS file_name, line_no,
         jumun_id, gogaek_id, jusik, georae_jongryu, jumunryang, jumun_ilsi
  FROM trade_upload WHERE file_name LIKE '%\\_resend.csv' ESCAPE '\\'),
o AS (
  SELECT file_name, line_no, jumun_id, gogaek_id, jusik, georae_jongryu, jumunryang, jumun_ilsi
  FROM trade_upload
  WHERE NOT (file_name LIKE '%\\_resend.csv' ESCAPE '\\') AND file_name IN (SELECT file_name FROM r)),
j AS (
  SELECT COALESCE(r.file_name, o.file_name) AS file_name, r.line_no IS NOT NULL AS in_r,
         o.line_no IS NOT NULL AS in_o,
         r.jumun_id IS NOT DISTINCT FROM o.jumun_id AND r.gogaek_id IS NOT DISTINCT FROM o.gogaek_id
         AND r.jusik IS NOT DISTINCT FROM o.jusik AND r.georae_jongryu IS NOT DISTINCT FROM o.georae_jongryu
         AND r.jumunryang IS NOT DISTINCT FROM o.jumunryang AND r.jumun_ilsi IS NOT DISTINCT FROM o.jumun_ilsi
         AS same
  FROM r FULL JOIN o ON r.file_name = o.file_name AND r.line_no = o.line_no)
SELECT file_name, COUNT(*) FILTER (WHERE in_r) AS resend_rows,
       COUNT(*) FILTER (WHERE in_r AND in_o AND same) AS same_rows,
       COUNT(*) FILTER (WHERE in_r AND in_o AND NOT same) AS changed_rows,
       COUNT(*) FILTER (WHERE NOT in_r) AS missing_rows,
       COUNT(*) FILTER (WHERE NOT in_o) AS extra_rows
FROM j GROUP BY file_name ORDER BY file_name"""

UPLOAD_FILE_QUALITY_SQL = """
WITH u AS (
  SELECT *, COALESCE(jumun_id = 'jumun_id' AND gogaek_id = 'gogaek_id' AND jusik = 'jusik'
                     AND georae_jongryu = 'georae_jongryu' AND jumunryang = 'jumunryang'
                     AND jumun_ilsi = 'jumun_ilsi', false) AS header
  FROM trade_upload)
SELECT file_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE header) AS header_lines,
  COUNT(*) FILTER (WHERE NOT header AND (NOT COALESCE(regexp_full_match(jumun_id, '[+-]?[0-9]+'), false)
                   OR TRY_CAST(jumun_id AS BIGINT) IS NULL)) AS bad_order_id,
  COUNT(*) FILTER (WHERE NOT header AND (NOT COALESCE(regexp_full_match(gogaek_id, '[+-]?[0-9]+'), false)
                   OR TRY_CAST(gogaek_id AS BIGINT) IS NULL)) AS bad_customer_id,
  COUNT(*) FILTER (WHERE NOT header AND (NOT COALESCE(regexp_full_match(jusik, '[+-]?[0-9]+'), false)
                   OR TRY_CAST(jusik AS INTEGER) IS NULL)) AS bad_stock_id,
  COUNT(*) FILTER (WHERE NOT header AND NOT COALESCE(georae_jongryu IN ('매수', '매도'), false)) AS bad_trade_type,
  COUNT(*) FILTER (WHERE NOT header AND (NOT COALESCE(regexp_full_match(jumunryang, '[+-]?[0-9]+'), false)
                   OR TRY_CAST(jumunryang AS INTEGER) IS NULL)) AS bad_quantity,
  COUNT(*) FILTER (WHERE NOT header AND (NOT COALESCE(regexp_full_match(jumun_ilsi,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}'), false)
                   OR TRY_STRPTIME(jumun_ilsi, '%Y-%m-%d %H:%M') IS NULL)) AS bad_order_datetime
FROM u GROUP BY file_name ORDER BY file_name"""
