"""Deployment settings: raw properties lines into effective settings and checks.

A settings file is ``key=value`` or ``key:value`` lines with ``#`` and ``!``
comments.  Lines are trimmed, a key's last assignment wins, and the values
stay text.  ``validate_settings`` lists every problem of a deployment before a
cleaner starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import job_settings

# Settings every cleaner deployment must give.
REQUIRED = [
    "batchDuration",
    "writeFileWindowLength",
    "zkQuorum",
    "group",
    "topics",
    "numThreads",
    "outputBrokerList",
    "topicForOutPut",
    "ErrorDataDir",
    "CheckpointDir",
]
# Settings that must be positive whole numbers.
INTEGERS = ["batchDuration", "writeFileWindowLength", "numThreads"]

BLANKS = r"^\s+|\s+$"
POSITIVE_WHOLE = r"\A0*[1-9][0-9]*\z"


def effective_settings(lines: DataFrame) -> DataFrame:
    """(deployment, setting, value, line_no) with the last assignment of each key."""
    text = F.regexp_replace("line", BLANKS, "")
    assignments = lines.select("deployment", "line_no", text.alias("_t")).where(
        (F.col("_t") != "") & ~F.col("_t").startswith("#") & ~F.col("_t").startswith("!") & F.col("_t").rlike("[=:]")
    )
    split = assignments.select(
        "deployment",
        "line_no",
        F.regexp_replace(F.regexp_extract("_t", r"^([^=:]*)[=:]", 1), BLANKS, "").alias("setting"),
        F.regexp_replace(F.regexp_extract("_t", r"^[^=:]*[=:](.*)$", 1), BLANKS, "").alias("value"),
    )
    last = split.groupBy("deployment", "setting").agg(F.max_by("value", "line_no").alias("value"), F.max("line_no").alias("line_no"))
    return last.select("deployment", "setting", "value", F.col("line_no").cast("int").alias("line_no"))


def load_settings(spark: SparkSession, root: str) -> DataFrame:
    """Effective settings of every deployment."""
    return effective_settings(job_settings(spark, root).dropDuplicates(["deployment", "line_no"]))


def _is_multiple(number: Column, of: Column) -> Column:
    """Whether one whole number in digits is a multiple of another, however many digits they have."""
    whole = "decimal(38,0)"
    of = F.regexp_replace(of, "^0+", "")
    small = F.when(F.length(of) <= 36, of).cast(whole)
    rest = F.aggregate(F.split(number, ""), F.lit(0).cast(whole), lambda rest, digit: ((rest * 10 + digit.cast("int")) % small).cast(whole))
    # Beyond 36 digits only the number itself is taken for a multiple.
    return F.when(small.isNull(), F.regexp_replace(number, "^0+", "") == of).otherwise(rest == 0)


def settings_problems(settings: DataFrame, deployments: DataFrame) -> DataFrame:
    """(deployment, problem) for every missing, malformed or unsafe setting of the ``deployments``."""
    wanted = sorted(set(REQUIRED) | set(INTEGERS))
    wide = settings.groupBy("deployment").agg(
        *[F.max(F.when(F.col("setting") == s, F.col("value"))).alias(s) for s in wanted]
    )

    wide = deployments.select("deployment").distinct().join(wide, "deployment", "left")

    def present(s):
        return F.col(s).isNotNull() & (F.col(s) != "")

    problems = [F.when(~present(s), F.lit(f"missing:{s}")) for s in REQUIRED]
    problems += [F.when(present(s) & ~F.col(s).rlike(POSITIVE_WHOLE), F.lit(f"not_integer:{s}")) for s in INTEGERS]
    both_ok = F.col("batchDuration").rlike(POSITIVE_WHOLE) & F.col("writeFileWindowLength").rlike(POSITIVE_WHOLE)
    problems.append(F.when(both_ok & ~_is_multiple(F.col("writeFileWindowLength"), F.col("batchDuration")), F.lit("window_not_multiple")))
    topics = F.transform(F.split(F.coalesce("topics", F.lit("")), ","), lambda t: F.regexp_replace(t, BLANKS, ""))
    problems.append(
        F.when(
            (F.col("outputBrokerList") == F.col("zkQuorum")) & F.array_contains(topics, F.col("topicForOutPut")),
            F.lit("sink_is_source"),
        )
    )
    listed = wide.select("deployment", F.explode(F.array(*problems)).alias("problem"))
    return listed.where(F.col("problem").isNotNull())


def validate_settings(spark: SparkSession, root: str) -> DataFrame:
    """Every settings problem of every deployment; a clean deployment gives no rows."""
    return settings_problems(load_settings(spark, root), job_settings(spark, root))


# Reference SQL (DuckDB) for the effective settings and their problems.
LOAD_SETTINGS_SQL = r"""
WITH t AS (SELECT DISTINCT deployment, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM job_settings),
a AS (
  SELECT deployment, line_no,
         regexp_replace(regexp_extract(l, '^([^=:]*)[=:]', 1), '^\s+|\s+$', '', 'g') AS setting,
         regexp_replace(regexp_extract(l, '^[^=:]*[=:](.*)$', 1), '^\s+|\s+$', '', 'g') AS value
  FROM t WHERE l <> '' AND NOT starts_with(l, '#') AND NOT starts_with(l, '!') AND regexp_matches(l, '[=:]'))
SELECT deployment, setting, arg_max(value, line_no) AS value, CAST(max(line_no) AS INTEGER) AS line_no
FROM a GROUP BY deployment, setting
"""

VALIDATE_SETTINGS_SQL = (
    "WITH s AS ("
    + LOAD_SETTINGS_SQL
    + r"""),
d AS (SELECT DISTINCT deployment FROM job_settings),
req(name) AS (VALUES ('batchDuration'), ('writeFileWindowLength'), ('zkQuorum'), ('group'), ('topics'),
                     ('numThreads'), ('outputBrokerList'), ('topicForOutPut'), ('ErrorDataDir'), ('CheckpointDir')),
ints(name) AS (VALUES ('batchDuration'), ('writeFileWindowLength'), ('numThreads')),
w AS (
  SELECT deployment,
         max(value) FILTER (WHERE setting = 'batchDuration') AS bd,
         max(value) FILTER (WHERE setting = 'writeFileWindowLength') AS wl,
         max(value) FILTER (WHERE setting = 'zkQuorum') AS zk,
         max(value) FILTER (WHERE setting = 'outputBrokerList') AS ob,
         max(value) FILTER (WHERE setting = 'topicForOutPut') AS tp,
         max(value) FILTER (WHERE setting = 'topics') AS ts
  FROM s GROUP BY deployment)
SELECT d.deployment, 'missing:' || req.name AS problem
FROM d CROSS JOIN req LEFT JOIN s ON s.deployment = d.deployment AND s.setting = req.name
WHERE coalesce(s.value, '') = ''
UNION ALL
SELECT s.deployment, 'not_integer:' || s.setting FROM s JOIN ints ON s.setting = ints.name
WHERE s.value <> '' AND NOT regexp_full_match(s.value, '0*[1-9][0-9]*')
UNION ALL
SELECT deployment, 'window_not_multiple' FROM w
WHERE regexp_full_match(bd, '0*[1-9][0-9]*') AND regexp_full_match(wl, '0*[1-9][0-9]*')
  AND CAST(wl AS HUGEINT) % CAST(bd AS HUGEINT) <> 0
UNION ALL
SELECT deployment, 'sink_is_source' FROM w
WHERE ob = zk AND list_contains(list_transform(string_split(coalesce(ts, ''), ','),
                                               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), tp)
"""
)
