"""Reference SQL fragments that state the input streams of the jobs.

They are written for DuckDB over views named like the stored tables, and are
composed into the reference SQL of individual jobs, which the tests compare
with the Spark results.
"""

# The categorical click stream: click 0 or 1, a real YYMMDDHH hour, each id once
# at its lowest line_no, seq by line_no.
IMPRESSIONS_STREAM_SQL = """
impressions_valid AS (
    SELECT * FROM impressions
    WHERE click IN (0, 1)
      AND regexp_full_match(hour, '[0-9]{8}')
      AND try_strptime('20' || hour, '%Y%m%d%H') IS NOT NULL
),
impressions_first AS (
    SELECT * FROM impressions_valid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
stream AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS seq FROM impressions_first
)"""

# Impressions with click 0 or 1, each id once at its lowest line_no (hour not checked).
IMPRESSIONS_DEDUP_SQL = """
impressions_dedup AS (
    SELECT * FROM impressions
    WHERE click IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
)"""

_MIXED_CONTENT = ", ".join(["label"] + [f"I{i}" for i in range(1, 14)] + [f"C{i}" for i in range(1, 27)])

# The mixed click stream: label 0 or 1, rows equal in all columns but line_no
# kept once at the lowest line_no, seq by line_no.
DISPLAY_LOG_STREAM_SQL = f"""
display_first AS (
    SELECT {_MIXED_CONTENT}, min(line_no) AS line_no
    FROM display_log WHERE label IN (0, 1)
    GROUP BY ALL
),
dstream AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS seq FROM display_first
)"""

# The stand-in prediction used by the evaluation jobs: mean click of the previous
# up to 1,000 rows with the same site_id (null its own key), 0 when none.
STAND_IN_PREDICTIONS_SQL = """
preds AS (
    SELECT seq, click AS label,
           coalesce(avg(click) OVER (PARTITION BY site_id ORDER BY seq
                                     ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING), 0.0) AS p
    FROM stream
)"""
