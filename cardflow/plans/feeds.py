"""Jobs over delivered feeds that landed as line tables (the ``feed_lines`` table).

Reading, checking and auditing the weekly client and financial CSV deliveries
before anything is merged or extracted from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas, workspace
from cardflow.operators import files, recovery
from cardflow.sources import feed, tables, versioned


def client_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client data line read with the declared eight-field layout, by position."""
    return feed.parse_lines(tables.feed_lines(spark, tables_dir), schemas.CLIENTS)


def financial_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every financial data line read with the declared six-field layout, by position."""
    return feed.parse_lines(tables.feed_lines(spark, tables_dir), schemas.FINANCIAL)


def malformed_financial_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial lines a permissive read keeps only partly (wrong field count or unreadable field)."""
    return feed.malformed_records(tables.feed_lines(spark, tables_dir), schemas.FINANCIAL)


def header_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file's header, and whether it names the declared columns in order."""
    return feed.header_check(tables.feed_lines(spark, tables_dir))


def split_clean_and_quarantine(lines: DataFrame, output_dir: str) -> dict[str, str]:
    """Write each feed's data lines once, split into clean typed rows and quarantined lines.

    Layout: ``<output_dir>/<feed>/status=clean`` holds typed rows,
    ``status=quarantined`` holds the line text and its reason. Both come from
    one classified write per feed, so every data line lands in exactly one of
    the two. Returns the folder per feed.
    """
    written = {}
    for layout in schemas.LAYOUTS.values():
        path = f"{output_dir.rstrip('/')}/{layout.feed}"
        clean = F.col("reason").isNull()
        classified = (
            feed.classify_lines(lines, layout)
            .withColumn("status", F.when(clean, "clean").otherwise("quarantined"))
            # Clean rows are kept typed; only quarantined ones need their raw text.
            .withColumn("line", F.when(~clean, F.col("line")))
        )
        classified.write.mode("overwrite").partitionBy("status").parquet(path)
        written[layout.feed] = path
    return written


def clean_table(spark: SparkSession, feed_path: str, layout: schemas.FeedLayout) -> DataFrame:
    """The clean typed rows of one feed written by ``split_clean_and_quarantine``."""
    return (
        spark.read.parquet(feed_path)
        .where(F.col("status") == "clean")
        .select("file_name", "line_no", *layout.names, "cut_at", "arrived_at")
    )


def quarantine_table(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """The quarantined lines of every feed written by ``split_clean_and_quarantine``."""
    parts = [
        spark.read.parquet(path)
        .where(F.col("status") == "quarantined")
        .select("file_name", "line_no", "feed", "line", "reason")
        for path in written.values()
    ]
    return parts[0].unionByName(parts[1])


def quarantine_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split delivered lines into clean tables and a quarantine; return the quarantine."""
    out = output_dir or workspace.new_folder(spark, "feed-split")
    written = split_clean_and_quarantine(tables.feed_lines(spark, tables_dir), out)
    return quarantine_table(spark, written)


def recover_reordered_clients(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Client records of files whose columns came in another order, read by the names in their header.

    Publishes two tables under ``output_dir``: ``recovered``, which is returned, and ``quarantine``,
    the quarantined lines that are left. A rerun replaces both, so no line is recovered twice.
    """
    out = output_dir or workspace.new_folder(spark, "recovered-clients")
    lines = tables.feed_lines(spark, tables_dir)
    versioned.publish(feed.reordered_rows(lines, schemas.CLIENTS), f"{out}/recovered")
    recovered = versioned.read_current(spark, f"{out}/recovered")
    left = feed.quarantined_lines(lines).join(recovered, ["file_name", "line_no"], "left_anti")
    versioned.publish(left, f"{out}/quarantine")
    return recovered


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: cut and landing times, data, blank, repeated and quarantined lines."""
    return files.file_inventory(tables.feed_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat, line for line, a file of the same feed that landed earlier."""
    return files.redelivered_files(tables.feed_lines(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after a file of a later cut of the same feed."""
    return files.late_files(tables.feed_lines(spark, tables_dir))


# DuckDB SQL over the stored tables (as views) for the file-level audits.

HEADER_CHECK_SQL = """
SELECT file_name, feed, line AS header,
       coalesce(array_to_string(list_transform(string_split(line, ','),
                                               lambda x: lower(trim(x))), ',')
                = CASE feed WHEN 'clients' THEN 'id,first_name,last_name,email,gender,country,phone,birthdate'
                            WHEN 'financial' THEN 'id,cc_t,cc_n,cc_mc,a,ac_t' END, false) AS header_ok
FROM feed_lines WHERE line_no = 1
"""

LATE_FILES_SQL = """
WITH f AS (SELECT file_name, any_value(feed) AS feed, any_value(cut_at) AS cut_at,
                  any_value(arrived_at) AS arrived_at
           FROM feed_lines GROUP BY file_name)
SELECT f.file_name, f.feed, f.cut_at, f.arrived_at, count(*) AS overtaken_by
FROM f JOIN f AS g ON g.feed = f.feed AND g.cut_at > f.cut_at AND g.arrived_at < f.arrived_at
GROUP BY f.file_name, f.feed, f.cut_at, f.arrived_at
"""

REDELIVERED_FILES_SQL = """
WITH f AS (SELECT file_name, any_value(feed) AS feed, any_value(arrived_at) AS arrived_at,
                  count(*) AS n
           FROM feed_lines GROUP BY file_name),
pairs AS (SELECT a.file_name, b.file_name AS other, b.arrived_at AS other_arrived
          FROM f a JOIN f b ON a.feed = b.feed AND a.n = b.n AND a.file_name <> b.file_name
          WHERE b.arrived_at < a.arrived_at
             OR (b.arrived_at = a.arrived_at AND b.file_name < a.file_name)),
differing AS (SELECT DISTINCT p.file_name, p.other
              FROM pairs p
              JOIN feed_lines x ON x.file_name = p.file_name
              LEFT JOIN feed_lines y ON y.file_name = p.other AND y.line_no = x.line_no
              WHERE y.line IS NULL OR y.line <> x.line),
copies AS (SELECT p.* FROM pairs p
           WHERE NOT EXISTS (SELECT 1 FROM differing d
                             WHERE d.file_name = p.file_name AND d.other = p.other))
SELECT file_name, other AS original_file_name
FROM copies
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY other_arrived, other) = 1
"""


def parsed_lines_sql(feed: str) -> str:
    """DuckDB SQL reading one feed's data lines by the same rules as ``feed.parse_lines``.

    Columns: the delivery columns, ``n_fields``, ``raw_<field>`` (text, NULL when
    empty) and the typed ``<field>`` of the feed's layout, in declared order.
    """
    layout = schemas.LAYOUTS[feed]
    raw_cols, typed_cols = [], []
    for i, (name, kind) in enumerate(layout.fields, start=1):
        v = f"v[{i}]"
        raw_cols.append(f"{v} AS raw_{name}")
        if kind == schemas.LONG:
            typed = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
        elif kind == schemas.BOOLEAN:
            typed = f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END"
        elif kind == schemas.TIMESTAMP:
            typed = (
                f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({v} AS TIMESTAMP) "
                f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) END"
            )
        else:
            typed = v
        typed_cols.append(f"{typed} AS {name}")
    return f"""
SELECT file_name, line_no, feed, line, cut_at, arrived_at, len(raw) AS n_fields,
       {", ".join(raw_cols)}, {", ".join(typed_cols)}
FROM (SELECT *,
             list_transform(raw, lambda f: CASE WHEN f = '' THEN NULL
                 WHEN f[1] = '"' THEN nullif(replace(regexp_extract(f, '^"((?:[^"\\\\]|\\\\.)*)"', 1), '\\"', '"')
                                            || regexp_extract(f, '^"(?:[^"\\\\]|\\\\.)*"(.*)$', 1), '')
                 ELSE f END) AS v
      FROM (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"\\\\]|\\\\.)*"[^,]*|[^,]*)', 1) AS raw
            FROM feed_lines
            WHERE feed = '{feed}' AND line_no > 1 AND line <> ''))
"""


def _reason_sql(feed: str) -> str:
    layout = schemas.LAYOUTS[feed]
    checks = [f"WHEN n_fields <> {layout.width} THEN 'field_count'"] + [
        f"WHEN raw_{name} IS NOT NULL AND {name} IS NULL THEN 'bad_{name}'"
        for name in layout.typed_fields()
    ]
    return "CASE WHEN NOT header_ok THEN 'bad_header' " + " ".join(checks) + " END"


# Per file: true when line 1 names the declared columns in order (files without line 1 fail).
FILE_VERDICT_SQL = """
SELECT file_name,
       coalesce(max(CASE WHEN line_no = 1 THEN
           array_to_string(list_transform(string_split(line, ','), lambda x: lower(trim(x))), ',')
           = CASE feed WHEN 'clients' THEN 'id,first_name,last_name,email,gender,country,phone,birthdate'
                       WHEN 'financial' THEN 'id,cc_t,cc_n,cc_mc,a,ac_t' END END), false) AS header_ok
FROM feed_lines GROUP BY file_name
"""


def classified_lines_sql(feed: str) -> str:
    """DuckDB SQL of one feed's data lines with their quarantine ``reason`` (NULL when clean)."""
    return f"""
SELECT p.*, {_reason_sql(feed)} AS reason
FROM ({parsed_lines_sql(feed)}) p JOIN ({FILE_VERDICT_SQL}) v USING (file_name)
"""


CLIENT_RECORDS_SQL = f"""
SELECT file_name, line_no, {", ".join(schemas.CLIENTS.names)} FROM ({parsed_lines_sql("clients")})
"""

FINANCIAL_RECORDS_SQL = f"""
SELECT file_name, line_no, {", ".join(schemas.FINANCIAL.names)} FROM ({parsed_lines_sql("financial")})
"""

MALFORMED_FINANCIAL_SQL = f"""
SELECT file_name, line_no, {", ".join(schemas.FINANCIAL.names)} FROM ({parsed_lines_sql("financial")})
WHERE n_fields <> 6 OR (raw_id IS NOT NULL AND id IS NULL)
   OR (raw_cc_n IS NOT NULL AND cc_n IS NULL) OR (raw_a IS NOT NULL AND a IS NULL)
"""

QUARANTINE_SQL = f"""
SELECT file_name, line_no, feed, line, reason FROM ({classified_lines_sql("clients")}) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, feed, line, reason FROM ({classified_lines_sql("financial")}) WHERE reason IS NOT NULL
"""

FILE_INVENTORY_SQL = f"""
WITH q AS ({QUARANTINE_SQL}),
rep AS (SELECT file_name, sum(n - 1) AS repeated_lines
        FROM (SELECT file_name, line, count(*) AS n FROM feed_lines
              WHERE line_no > 1 AND line <> '' GROUP BY file_name, line)
        GROUP BY file_name)
SELECT f.file_name, any_value(f.feed) AS feed, any_value(f.cut_at) AS cut_at,
       any_value(f.arrived_at) AS arrived_at,
       count(*) FILTER (WHERE f.line_no > 1 AND f.line <> '') AS data_lines,
       count(*) FILTER (WHERE f.line_no > 1 AND f.line = '') AS blank_lines,
       CAST(coalesce(any_value(rep.repeated_lines), 0) AS BIGINT) AS repeated_lines,
       CAST(coalesce((SELECT count(*) FROM q WHERE q.file_name = f.file_name), 0) AS BIGINT) AS quarantined_lines
FROM feed_lines f LEFT JOIN rep USING (file_name)
GROUP BY f.file_name
"""


def missing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cuts for which a branch sent its client file but no financial file, or the reverse."""
    return files.missing_deliveries(tables.load(spark, tables_dir, "feed_deliveries"))


# DuckDB SQL over the delivery log for the same cuts.
MISSING_DELIVERIES_SQL = """
SELECT branch, cut_at,
       CASE WHEN min(feed) = 'clients' THEN 'financial' ELSE 'clients' END AS missing_feed
FROM feed_deliveries
WHERE feed IN ('clients', 'financial')
GROUP BY branch, cut_at
HAVING count(DISTINCT feed) = 1
"""


def branch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a branch stopped sending a feed, so that what is missing can be requested."""
    return files.branch_outages(tables.load(spark, tables_dir, "feed_deliveries"))


# DuckDB SQL over the delivery log: every watched cut without a delivery, joined to runs.
BRANCH_OUTAGES_SQL = """
WITH sent AS (SELECT DISTINCT branch, feed, cut_at FROM feed_deliveries WHERE feed IN ('clients', 'financial')),
cuts AS (SELECT cut_at, row_number() OVER (ORDER BY cut_at) AS n FROM (SELECT DISTINCT cut_at FROM sent)),
missed AS (SELECT b.branch, f.feed, c.cut_at, c.n
           FROM (SELECT branch, min(cut_at) AS opened FROM sent GROUP BY branch) b
           JOIN cuts c ON c.cut_at >= b.opened CROSS JOIN (VALUES ('clients'), ('financial')) f(feed)
           WHERE NOT EXISTS (SELECT 1 FROM sent s
                             WHERE s.branch = b.branch AND s.feed = f.feed AND s.cut_at = c.cut_at))
SELECT branch, feed, min(cut_at) AS first_missed, max(cut_at) AS last_missed, count(*) AS missed_cuts,
       max(n) = (SELECT max(n) FROM cuts) AS ongoing
FROM (SELECT *, n - row_number() OVER (PARTITION BY branch, feed ORDER BY n) AS run FROM missed)
GROUP BY branch, feed, run
"""


def recover_unidentified(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Delivered lines with an unreadable client id, given back to the client they belong to.

    Publishes three tables under ``output_dir``: ``clients`` and ``financial`` hold the recovered
    records with the id found, ``quarantine`` the quarantined lines that are left. A rerun replaces
    them, so no line is recovered twice. Returns ``file_name, line_no, feed, id``.
    """
    out = output_dir or workspace.new_folder(spark, "identified")
    lines = tables.feed_lines(spark, tables_dir)
    found = recovery.identified_lines(tables.clients(spark, tables_dir), tables.accounts(spark, tables_dir), lines)
    recovered = []
    for layout, rows in found.items():
        versioned.publish(rows, f"{out}/{layout.feed}")
        recovered.append(versioned.read_current(spark, f"{out}/{layout.feed}").select(
            "file_name", "line_no", F.lit(layout.feed).alias("feed"), "id"
        ))
    whole = recovered[0].unionByName(recovered[1])
    versioned.publish(feed.quarantined_lines(lines).join(whole, ["file_name", "line_no"], "left_anti"), f"{out}/quarantine")
    return whole


# DuckDB SQL comparing every line without a readable id with every version of every record.
UNIDENTIFIED_SQL = f"""
WITH c AS ({classified_lines_sql("clients")}), f AS ({classified_lines_sql("financial")}),
people AS (SELECT id, first_name, last_name, email, phone, birthdate FROM client_profiles WHERE id IS NOT NULL
           UNION SELECT id, first_name, last_name, email, phone, birthdate FROM c WHERE reason IS NULL AND id IS NOT NULL),
cards AS (SELECT id, cc_n FROM card_accounts WHERE id IS NOT NULL AND cc_n IS NOT NULL
          UNION SELECT id, cc_n FROM f WHERE reason IS NULL AND id IS NOT NULL AND cc_n IS NOT NULL),
found AS (SELECT c.file_name, c.line_no, c.feed, p.id FROM c JOIN people p
          ON coalesce(c.first_name = p.first_name, false)::INT + coalesce(c.last_name = p.last_name, false)::INT
             + coalesce(c.email = p.email, false)::INT + coalesce(c.phone = p.phone, false)::INT
             + coalesce(c.birthdate = p.birthdate, false)::INT >= 3
          WHERE c.reason = 'bad_id'
          UNION ALL
          SELECT f.file_name, f.line_no, f.feed, k.id FROM f JOIN cards k USING (cc_n) WHERE f.reason = 'bad_id')
SELECT file_name, line_no, feed, min(id) AS id FROM found
GROUP BY file_name, line_no, feed HAVING count(DISTINCT id) = 1
"""
