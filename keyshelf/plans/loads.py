"""Bulk loads of ``emp`` from raw CSV lines: parse, check, quarantine, resolve
repeated keys and write a keyed table.

Input is a DataFrame of lines (``file_name``, ``line_no``, ``line``), one row
per line of each CSV file.  Line 1 of a file is its header; empty lines are
skipped.  A line loads when it splits into exactly the six declared fields
and each field holds a value of its column's type; otherwise it is
quarantined with the first rule it breaks.  When several loadable lines carry
one key, the line with the greatest ``(file_name, line_no)`` wins.  All
parsing is built-in string functions, so it stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyshelf.functions import csvline
from keyshelf.operators.table import KeyedTable, create_table
from keyshelf.session import fresh_path
from keyshelf.sources.catalog import split_points, store_table

# The declared schema of a bulk-load file: six text fields, in this order.
LOAD_SCHEMA = StructType([StructField(c, StringType()) for c in
                          ["ID", "NAME", "DESCR", "DEPT", "SALARY", "HIRED"]])
FIELDS = LOAD_SCHEMA.fieldNames()
LOADED_COLUMNS = ["id", "name", "descr", "dept", "salary", "hired"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Content lines with their six fields parsed, typed and checked.

    Adds the raw fields (``raw_id`` ...), the typed values and ``reason``: null for a
    loadable line, else the first rule it breaks ('malformed', 'bad_id',
    'empty_name', 'bad_salary', 'bad_hired').
    """
    text = csvline.strip_cr(F.col("line"))
    body = lines.select("file_name", "line_no", text.alias("_t")).where(
        (F.col("line_no") != 1) & (F.col("_t") != ""))
    raw = ["raw_" + f.lower() for f in FIELDS]
    parsed = body.select(
        "file_name", "line_no", csvline.well_formed(F.col("_t"), len(FIELDS)).alias("_ok"),
        *csvline.fields(F.col("_t"), raw),
    )
    typed = parsed.select(
        "file_name", "line_no", "_ok", *raw,
        csvline.as_long(F.col("raw_id")).alias("id"),
        F.col("raw_name").alias("name"),
        csvline.empty_as_null(F.col("raw_descr")).alias("descr"),
        csvline.empty_as_null(F.col("raw_dept")).alias("dept"),
        csvline.as_amount(F.col("raw_salary")).alias("salary"),
        csvline.as_date(F.col("raw_hired")).alias("hired"),
    )
    reason = (
        F.when(~F.col("_ok"), F.lit("malformed"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("name") == "", F.lit("empty_name"))
        .when((F.col("raw_salary") != "") & F.col("salary").isNull(), F.lit("bad_salary"))
        .when((F.col("raw_hired") != "") & F.col("hired").isNull(), F.lit("bad_hired"))
    )
    return typed.withColumn("reason", reason).drop("_ok")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no and reason."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Lines that load, typed, with their file name and line number."""
    return parse_lines(lines).where(F.col("reason").isNull()).select("file_name", "line_no", *LOADED_COLUMNS)


def winning_lines(loadable: DataFrame) -> DataFrame:
    """One row per key: the line with the greatest (file_name, line_no).

    ``max_by`` combines on each map task before the shuffle on the key, so a
    key repeated on many lines ships one partial winner per task.
    """
    payload = F.struct("descr", "dept", "salary", "hired")
    w = loadable.groupBy("id", "name").agg(
        F.max_by(payload, F.struct("file_name", "line_no")).alias("_w"))
    return w.select("id", "name", "_w.descr", "_w.dept", "_w.salary", "_w.hired")


def load_emp_lines(lines: DataFrame, root: str, splits: list[list], quarantine: str) -> tuple[KeyedTable, dict]:
    """Load CSV lines into a new keyed table at ``root``, split at ``splits``.

    Rejected lines are written to ``quarantine`` with their reason.  Returns
    the table and the counts of loaded rows, loadable lines and rejected lines.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason") \
        .write.mode("errorifexists").parquet(quarantine)
    rows = winning_lines(parsed.where(F.col("reason").isNull()))
    # Keys are unique and non-null by construction, so the load skips the key check.
    table = create_table(rows, root, ["id", "name"], splits, check=False)
    rejected = spark.read.parquet(quarantine).count()
    stats = {"loaded": table.read(columns=["id"]).count(), "rejected": rejected}
    return table, stats


# ---------------------------------------------------------------- jobs on the store
# The same parsing as plain SQL (RE2 regular expressions), stating the results for tests.
_F = '("(?:[^"]|"")*"|[^",]*)'
_LINE = "^" + ",".join([_F] * 6) + "$"


def _unq(i: int) -> str:
    f = f"regexp_extract(t, '{_LINE}', {i})"
    return (f"CASE WHEN starts_with({f}, '\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') "
            f"ELSE {f} END")


PARSED_LINES_SQL = f"""
WITH raw AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM load_lines
),
body AS (SELECT * FROM raw WHERE line_no <> 1 AND t <> ''),
f AS (
  SELECT file_name, line_no, regexp_matches(t, '{_LINE}') AS ok,
    {_unq(1)} AS f_id, {_unq(2)} AS f_name, {_unq(3)} AS f_descr,
    {_unq(4)} AS f_dept, {_unq(5)} AS f_salary, {_unq(6)} AS f_hired
  FROM body
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(f_id, '^-?[0-9]+$') THEN TRY_CAST(f_id AS BIGINT) END AS id,
    CASE WHEN regexp_matches(f_salary, '^-?[0-9]{{1,10}}(\\.[0-9]{{1,2}})?$')
         THEN TRY_CAST(f_salary AS DECIMAL(12,2)) END AS salary,
    CASE WHEN regexp_matches(f_hired, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN TRY_CAST(f_hired AS DATE) END AS hired
  FROM f
),
checked AS (
  SELECT *, CASE WHEN NOT ok THEN 'malformed' WHEN id IS NULL THEN 'bad_id'
    WHEN f_name = '' THEN 'empty_name'
    WHEN f_salary <> '' AND salary IS NULL THEN 'bad_salary'
    WHEN f_hired <> '' AND hired IS NULL THEN 'bad_hired' END AS reason
  FROM typed
),
loadable AS (
  SELECT file_name, line_no, id, f_name AS name, nullif(f_descr, '') AS descr,
         nullif(f_dept, '') AS dept, salary, hired
  FROM checked WHERE reason IS NULL
)"""

REJECTED_LINES_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

LOADED_ROWS_SQL = PARSED_LINES_SQL + """
SELECT id, name, descr, dept, salary, hired FROM loadable
QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY file_name DESC, line_no DESC) = 1
"""

REPEATED_KEYS_SQL = PARSED_LINES_SQL + """
SELECT id, name, count(*) AS n_lines,
  count(DISTINCT (descr, dept, salary, hired)) AS n_variants,
  arg_max(file_name, (file_name, line_no)) AS winner_file,
  arg_max(line_no, (file_name, line_no)) AS winner_line
FROM loadable GROUP BY id, name HAVING count(*) > 1
"""


def rejected_load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every bulk-load line that cannot load, with the first rule it breaks."""
    return rejected_lines(store_table(spark, folder, "load_lines"))


def repeated_loaded_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carried by two or more loadable lines: line and variant counts and the winning line.

    Lines are first reduced per (key, content), so a key repeated on many
    lines ships one row per content variant and task, then per key.
    """
    ok = loadable_lines(store_table(spark, folder, "load_lines"))
    per_variant = ok.groupBy("id", "name", "descr", "dept", "salary", "hired").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("file_name", "line_no")).alias("top"))
    g = per_variant.groupBy("id", "name").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_variants"),
        F.max("top").alias("w"))
    return g.where(F.col("n_lines") > 1).select(
        "id", "name", "n_lines", "n_variants",
        F.col("w.file_name").alias("winner_file"), F.col("w.line_no").alias("winner_line"))


def loaded_emp_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the CSV lines into a new keyed table split at the store's split
    points and return its rows."""
    splits = split_points(store_table(spark, folder, "region_splits"))
    table, _ = load_emp_lines(store_table(spark, folder, "load_lines"), fresh_path(spark, "tables", "bulk"),
                              splits, fresh_path(spark, "quarantine", "lines"))
    return table.read()
