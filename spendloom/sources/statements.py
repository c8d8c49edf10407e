"""Statement files: listing, layout recognition, schema drift and CSV records.

The statements folder arrives as a table with one row per file (path,
modified_at, size_bytes, content).  Parsing stays inside Spark:

* records are cut from the content with one regular expression that keeps
  quoted cells (commas, doubled quotes, line breaks) inside their record and
  never matches a blank line;
* each record is split into positional fields by a second expression (a
  field is a quoted section with doubled quotes, or a run without commas),
  and the file's own header decides which position feeds which declared
  column, so basic and extended exports of one layout parse alike and a
  trailing extra field is ignored.

Every file is independent, so the work spreads over as many tasks as there
are files; a file is never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import canonical_amount
from spendloom.functions.dates import try_us_date
from spendloom.functions.text import WHITE, snake_case, trim_white
from spendloom.sources.layouts import BY_NAME, LAYOUTS, Layout

# A quote opens a cell only at the cell's start; elsewhere it is a character like any other.
CELL = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
# One CSV record: cells between commas, no line break outside quoted ones; blank lines are none.
RECORD = rf'(?=[^\r\n]){CELL}(?:,{CELL})*+'
# One field after its separating comma (a comma is put in front of every record).
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def read_statement_folder(spark, folder: str, names: str = "*") -> DataFrame:
    """The statements folder as a table: path, modified_at, size_bytes, content (UTF-8 text).

    Every file below ``folder`` (any depth) whose name matches the glob pattern
    ``names`` is one row; the parsing jobs decide which are statements.  A
    statement that isn't UTF-8 stops the job; in other files, such as PDFs, bad
    bytes are replaced.  Reading is split across tasks by file, like any file source.
    """
    text = F.col("content").cast("string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(folder)
    return files.select(
        F.regexp_replace(F.col("path"), "^file:", "").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.when(F.lower("path").endswith(".csv"), F.validate_utf8(text)).otherwise(F.make_valid_utf8(text)).alias("content"),
    )


def account_exports(spark, folder: str) -> DataFrame:
    """The statements of a folder that holds one folder for each account; all other files are never read."""
    depth = F.size(F.split(F.lit(folder.rstrip("/").removeprefix("file:")), "/")) + 2
    return read_statement_folder(spark, folder, "*.[cC][sS][vV]").where(F.size(F.split("path", "/")) == depth)


def discover_files(statement_files: DataFrame) -> DataFrame:
    """Statement files (``.csv`` in any case) with the account taken from the parent folder."""
    return with_account(statement_files).drop("content")


def with_account(statement_files: DataFrame) -> DataFrame:
    parts = F.split(F.col("path"), "/")
    return statement_files.where(F.lower(F.col("path")).endswith(".csv")).select(
        "path",
        F.concat_ws("/", F.element_at(parts, -2), F.element_at(parts, -1)).alias("rel_path"),
        F.element_at(parts, -2).alias("account_key"),
        F.col("modified_at").alias("mtime"),
        F.col("size_bytes").alias("size"),
        "content",
    )


def header_names(content: Column) -> Column:
    """Names of the first line, BOM dropped, each trimmed of white space."""
    first = F.regexp_replace(F.substring_index(content, "\n", 1), "^﻿", "")
    return F.transform(F.split(first, ","), lambda n: trim_white(n))


def layout_of(names: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """The first layout whose signature names all occur in the header (exact, case-sensitive)."""
    expr = F.lit(None).cast("string")
    for layout in reversed(layouts):
        sig = F.array(*[F.lit(s) for s in layout.signature])
        has_all = F.size(F.array_except(sig, names)) == 0
        expr = F.when(has_all, F.lit(layout.name)).otherwise(expr)
    return expr


def with_layout(statement_files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Listing columns plus content, header names and layout (null when unknown or empty)."""
    files = with_account(statement_files)
    names = F.when(F.coalesce(F.length("content"), F.lit(0)) > 0, header_names(F.col("content")))
    return files.withColumn("_names", names).withColumn(
        "layout", F.when(F.col("_names").isNotNull(), layout_of(F.col("_names"), layouts))
    )


def layout_detect(statement_files: DataFrame) -> DataFrame:
    return with_layout(statement_files).select(
        "path",
        F.coalesce(F.array_join("_names", ","), F.lit("")).alias("header"),
        "layout",
    )


def _declared(layout_col: Column, layouts: Sequence[Layout]) -> Column:
    expr = F.array().cast("array<string>")
    for layout in layouts:
        expr = F.when(layout_col == layout.name, F.array(*[F.lit(c) for c in layout.columns])).otherwise(expr)
    return expr


def _undeclared(layouts: Sequence[Layout]) -> Column:
    """Header columns, in snake case, that the file's layout does not declare."""
    named = F.filter(F.transform("_names", snake_case), lambda c: c != "")
    return F.array_except(named, _declared(F.col("layout"), layouts))


def schema_drift(statement_files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """(path, layout, column_name) for every header column the layout does not declare."""
    files = with_layout(statement_files, layouts).where(F.col("layout").isNotNull())
    return files.select("path", "layout", F.explode(_undeclared(layouts)).alias("column_name"))


def loadable_files(statement_files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Files with a known layout and no drift, with their header and content."""
    return with_layout(statement_files, layouts).where(F.col("layout").isNotNull() & (F.size(_undeclared(layouts)) == 0))


def _unquote(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _cell(raw: Column) -> Column:
    """Empty cell -> null; otherwise trimmed of white space (so blanks become '')."""
    return F.when(raw.isNull() | (raw == ""), F.lit(None)).otherwise(trim_white(raw))


def records(files: DataFrame) -> DataFrame:
    """One row per data record: file columns, source_line (header = 1) and text fields."""
    exploded = files.select(
        "*", F.posexplode(F.regexp_extract_all(F.col("content"), F.lit(RECORD), 0)).alias("_pos", "_record")
    ).where(F.col("_pos") > 0)
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.col("_record")), F.lit(FIELD), 1), _unquote
    )
    parsed = exploded
    snake = F.transform("_names", snake_case)
    return parsed.select(
        "path", "rel_path", "account_key", "mtime", "layout",
        (F.col("_pos") + 1).cast("long").alias("source_line"),
        fields.alias("_fields"),
        snake.alias("_cols"),
    )


def column_value(name: str | Column) -> Column:
    """A declared column's cell, found by its position in the file's header."""
    pos = F.array_position(F.col("_cols"), F.lit(name)).cast("int")
    return _cell(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)))


def layout_value(role: str, layouts: Sequence[Layout]) -> Column:
    """The cell of the column that plays ``role`` in the file's layout, such as 'date_column'."""
    name = F.lit(None).cast("string")
    for layout in layouts:
        name = F.when(F.col("layout") == layout.name, getattr(layout, role)).otherwise(name)
    return column_value(name)


def parsed_records(statement_files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Records of loadable files with the hash inputs, before dropping empty amounts."""
    rec = records(loadable_files(statement_files, layouts))
    return rec.select(
        F.col("rel_path").alias("source_file"),
        "source_line", "layout", "account_key", "path", "mtime", "_fields", "_cols",
        layout_value("date_column", layouts).alias("date_text"),
        layout_value("description_column", layouts).alias("description"),
        layout_value("amount_column", layouts).alias("amount_text"),
    )


def parse_statement_rows(statement_files: DataFrame) -> DataFrame:
    rows = parsed_records(statement_files).where(F.coalesce(F.col("amount_text"), F.lit("")) != "")
    return rows.select(
        "source_file", "source_line", "layout", "account_key", "date_text", "description", "amount_text"
    )


def with_amount(rows: DataFrame) -> DataFrame:
    amount = canonical_amount(F.col("amount_text"))
    return rows.withColumn("amount", amount).withColumn("valid", F.col("amount").isNotNull())


def normalize_amount(statement_files: DataFrame) -> DataFrame:
    return with_amount(parse_statement_rows(statement_files)).select(
        "source_file", "source_line", "amount_text", "amount", "valid"
    )


def with_date_check(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_ok", try_us_date(F.col("date_text")).isNotNull())


def declared_values(layout_name: str) -> list[Column]:
    return [column_value(c).alias(c) for c in BY_NAME[layout_name].columns]


# Reference SQL (DuckDB) over the statement_files view, for checking the plans above.
STATEMENTS_SQL = r"""
files AS (
  SELECT path, modified_at AS mtime, size_bytes AS size, content,
         string_split(path, '/')[-2] || '/' || string_split(path, '/')[-1] AS rel_path,
         string_split(path, '/')[-2] AS account_key
  FROM statement_files WHERE lower(path) LIKE '%.csv'
),
hdr AS (
  SELECT *,
    CASE WHEN length(coalesce(content, '')) > 0 THEN
      list_transform(string_split(regexp_replace(split_part(content, chr(10), 1), '^' || chr(65279), ''), ','),
                     lambda n: regexp_replace(n, '^WS+|WS+$', '', 'g')) END AS names
  FROM files
),
detected AS (
  SELECT *,
    CASE WHEN names IS NULL THEN NULL
         WHEN list_has_all(names, ['Details', 'Posting Date', 'Description', 'Amount']) THEN 'chase_checking'
         WHEN list_has_all(names, ['Transaction Date', 'Post Date', 'Description', 'Amount']) THEN 'chase_card'
         WHEN list_has_all(names, ['Date', 'Description', 'Amount']) THEN 'amex' END AS layout,
    list_transform(names, lambda n: regexp_replace(regexp_replace(lower(n), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'))
      AS cols
  FROM hdr
),
declared(layout, declared) AS (VALUES
  ('chase_checking', ['details', 'posting_date', 'description', 'amount', 'type', 'balance', 'check_or_slip']),
  ('chase_card', ['transaction_date', 'post_date', 'description', 'category', 'type', 'amount', 'memo']),
  ('amex', ['date', 'description', 'card_member', 'account', 'amount', 'extended_details',
            'appears_on_your_statement_as', 'address', 'city_state', 'zip_code', 'country', 'reference', 'category'])
),
drift AS (
  SELECT DISTINCT d.path, d.layout, c.column_name
  FROM detected d JOIN declared USING (layout),
       (SELECT unnest(d.cols) AS column_name) c
  WHERE c.column_name <> '' AND NOT list_contains(declared.declared, c.column_name)
),
loadable AS (
  SELECT * FROM detected WHERE layout IS NOT NULL AND path NOT IN (SELECT path FROM drift)
),
recs AS (
  SELECT path, rel_path, account_key, layout, cols,
         unnest(regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+')) AS rec,
         unnest(generate_series(1, len(regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+')))) AS source_line
  FROM loadable
),
fields AS (
  SELECT *, list_transform(regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,]*)', 1),
              lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM recs WHERE source_line > 1
),
cells AS (
  SELECT rel_path AS source_file, CAST(source_line AS BIGINT) AS source_line, layout, account_key, path,
    (SELECT CASE WHEN v IS NULL OR v = '' THEN NULL ELSE regexp_replace(v, '^WS+|WS+$', '', 'g') END
     FROM (SELECT f[list_position(cols, CASE layout WHEN 'chase_checking' THEN 'posting_date'
                                                    WHEN 'chase_card' THEN 'transaction_date' ELSE 'date' END)] AS v))
      AS date_text,
    (SELECT CASE WHEN v IS NULL OR v = '' THEN NULL ELSE regexp_replace(v, '^WS+|WS+$', '', 'g') END
     FROM (SELECT f[list_position(cols, 'description')] AS v)) AS description,
    (SELECT CASE WHEN v IS NULL OR v = '' THEN NULL ELSE regexp_replace(v, '^WS+|WS+$', '', 'g') END
     FROM (SELECT f[list_position(cols, 'amount')] AS v)) AS amount_text
  FROM fields
),
parsed AS (SELECT * FROM cells WHERE coalesce(amount_text, '') <> ''),
amounts AS (
  SELECT *, regexp_replace(regexp_replace(amount_text, ',', '', 'g'), '^WS+|WS+$', '', 'g') AS num
  FROM parsed
),
valued AS (
  SELECT *,
    CASE WHEN regexp_full_match(num, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(round_even(try_cast(num AS DECIMAL(38,18)), 2) AS DECIMAL(38,2)) END AS v
  FROM amounts
),
normalized AS (
  SELECT *, CASE WHEN v IS NULL THEN NULL WHEN num LIKE '-%' AND v = 0 THEN '-0.00'
                 ELSE CAST(v AS VARCHAR) END AS amount,
         v IS NOT NULL AS valid,
         regexp_full_match(coalesce(date_text, ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           AND try_strptime(date_text, '%m/%d/%Y') IS NOT NULL AS date_ok
  FROM valued
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, coalesce(date_text, ''), coalesce(description, ''),
                                            coalesce(amount, '') ORDER BY source_line) AS occurrence_n
  FROM normalized WHERE valid
),
hashed AS (
  SELECT *, sha256(account_key || '|' || coalesce(date_text, '') || '|' || coalesce(description, '') || '|'
                   || amount || '|' || CAST(occurrence_n AS VARCHAR)) AS txn_hash
  FROM numbered
)
""".replace("WS", WHITE)

DISCOVER_FILES_SQL = "WITH " + STATEMENTS_SQL + " SELECT path, rel_path, account_key, mtime, size FROM files"
LAYOUT_DETECT_SQL = "WITH " + STATEMENTS_SQL + """
SELECT path, coalesce(array_to_string(names, ','), '') AS header, layout FROM detected"""
SCHEMA_DRIFT_SQL = "WITH " + STATEMENTS_SQL + " SELECT path, layout, column_name FROM drift"
PARSE_STATEMENT_ROWS_SQL = "WITH " + STATEMENTS_SQL + """
SELECT source_file, source_line, layout, account_key, date_text, description, amount_text FROM parsed"""
NORMALIZE_AMOUNT_SQL = "WITH " + STATEMENTS_SQL + """
SELECT source_file, source_line, amount_text, amount, valid FROM normalized"""
OCCURRENCE_NUMBER_SQL = "WITH " + STATEMENTS_SQL + """
SELECT source_file, source_line, CAST(occurrence_n AS BIGINT) AS occurrence_n FROM hashed"""
TXN_HASH_SQL = "WITH " + STATEMENTS_SQL + " SELECT source_file, source_line, account_key, txn_hash FROM hashed"
QUARANTINE_BAD_ROWS_SQL = "WITH " + STATEMENTS_SQL + """
SELECT source_file, source_line, layout, amount_text, date_text,
       concat_ws(',', CASE WHEN NOT valid THEN 'amount' END, CASE WHEN NOT date_ok THEN 'date' END) AS reason
FROM normalized WHERE NOT valid OR NOT date_ok"""
