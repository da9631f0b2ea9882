"""How busy the database server was, and with what, from its statement log."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import from_wall_micros, wall_micros
from ridgeline.functions.text import BLOCK_COMMENT, STRING_LITERAL, statement_fingerprint
from ridgeline.operators.ordered import earlier_weight
from ridgeline.schemas import RETAIL_TABLES
from ridgeline.sources.exports import Exports

MINUTE = 60_000_000


def statement_concurrency(statements: DataFrame) -> DataFrame:
    """The most statements running at once in each minute, and how many ran on average.

    Each statement adds one at its start and takes one away at its end. Within a minute
    these steps give the peak and the time run, both relative to the number running when
    the minute began; that number is the sum of all earlier steps. So a statement that
    runs for days costs two rows, not one for each minute.
    """
    length = F.round(F.col("exec_ms") * 1000)
    lasting = F.col("exec_ms").isNotNull() & ~F.isnan("exec_ms") & (F.col("exec_ms") < float("inf")) & (F.col("exec_ms") >= 0.001)
    spans = statements.filter(lasting).select(wall_micros("started_at").alias("start"), length.cast("long").alias("length"))
    steps = (
        spans.select(F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
            F.struct((F.col("start") + F.col("length")).alias("at"), F.lit(-1).alias("step")),
        )))
        .groupBy("at").agg(F.sum("step").alias("step"))
        .withColumn("minute", F.floor(F.col("at") / MINUTE).cast("long"))
    )
    # At most one row for each microsecond of a minute, however many statements.
    running = F.sum("step").over(Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    changed = steps.withColumn("running", running).groupBy("minute").agg(
        F.sum("step").alias("change"),
        F.max("running").alias("highest"),
        F.min("at").alias("first"),
        F.sum(F.col("step") * ((F.col("minute") + 1) * MINUTE - F.col("at"))).alias("time_run"),
    )
    bounds = statements.agg(F.max(F.floor(wall_micros("started_at") / MINUTE)).alias("last")).join(
        changed.agg(F.min("minute").alias("begin"))
    )
    minutes = bounds.filter(F.col("begin").isNotNull()).select(F.explode(F.sequence("begin", "last")).alias("minute"))
    every = minutes.join(changed, "minute", "left").select(
        F.lit(0).alias("log"), from_wall_micros(F.col("minute") * MINUTE).alias("minute"),
        F.coalesce("change", F.lit(0)).alias("change"), "highest",
        # Those already running count as long as no step falls on the minute's very start.
        (F.col("first").isNull() | (F.col("first") > F.col("minute") * MINUTE)).alias("carried"),
        F.coalesce("time_run", F.lit(0)).alias("time_run"),
    )
    before = earlier_weight(every, "log", "minute", "change")
    highest = F.greatest("highest", F.when(F.col("carried"), 0))
    return every.join(before, ["log", "minute"]).select(
        "minute", (F.col("earlier") + highest).alias("peak_running"),
        (F.col("earlier") + F.col("time_run") / MINUTE).alias("avg_running"),
    ).filter("peak_running > 0")


def statement_concurrency_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_concurrency(Exports(spark, root).statements)


STATEMENT_CONCURRENCY_SQL = """
WITH s AS (SELECT epoch_us(started_at) AS a, epoch_us(started_at) + round(exec_ms * 1000)::BIGINT AS b FROM statement_log
           WHERE exec_ms >= 0.001 AND isfinite(exec_ms)),
m AS (SELECT unnest(range(a // 60000000, (b - 1) // 60000000 + 1)) AS m, a, b FROM s),
c AS (SELECT m, greatest(a, m * 60000000) AS a, least(b, (m + 1) * 60000000) AS b FROM m
      WHERE m <= (SELECT epoch_us(max(started_at)) // 60000000 FROM statement_log)),
-- The number running is highest at the start of some statement.
p AS (SELECT x.m, x.a, count(*) AS n FROM (SELECT DISTINCT m, a FROM c) x JOIN c y ON x.m = y.m AND y.a <= x.a AND y.b > x.a GROUP BY 1, 2)
SELECT make_timestamp(c.m * 60000000) AS minute, any_value(q.n) AS peak_running, sum(c.b - c.a) / 60000000.0 AS avg_running
FROM c JOIN (SELECT m, max(n) AS n FROM p GROUP BY 1) q ON q.m = c.m GROUP BY c.m
"""

# -------------------------------------------------------------- index_candidates

_NAME = r"""(?:"[^"]*"|`[^`]*`|[^\W\d]\w*)"""
#: A dotted name, a cast, a comparison, or a mark. What follows an open quote or comment is lost.
_TOKEN = re.compile(rf"{_NAME}(?:\s*\.\s*{_NAME})*|::\s*\w+|->>|->|=>|<->|<@|@>|<>|!=|<=|>=|'.*|/\*.*|\S", re.DOTALL)
_COMPARISONS = {"=", "<>", "!=", "<", ">", "<=", ">="}
_TESTS = {"in", "like", "between", "is"}
_SOURCES = {"from", "join", "using", "into", "update"}
#: Words that end a condition or a list of tables.
_CLAUSES = _SOURCES | set(
    "select where on set group order having limit offset fetch union intersect except window returning values "
    "left right inner full cross natural for matched ;".split()
)


class _Query:
    """Tables that one query of a statement reads, by every name they go by there."""

    def __init__(self, outer: _Query | None, named: set[str]):
        self.outer, self.named, self.tables = outer, named, {}

    def has_named(self, name: str) -> bool:
        return name in self.named or (self.outer is not None and self.outer.has_named(name))


class _Level:
    """What holds between a pair of parentheses: the query, and which part of it."""

    def __init__(self, query: _Query, testing: bool, source: bool, names: str | None = None):
        self.query, self.testing, self.names = query, testing, names
        self.listing = self.wanted = self.source = source


def tested_columns(statement: str, columns: dict[str, list[str]]) -> list[tuple[str, str]]:
    """Columns of the tables in ``columns`` that a statement compares in WHERE or ON.

    ``statement`` is in lower case. Names are looked up once all is read, as a
    subquery may stand before the tables of the query around it.
    """
    words = [re.sub(r"""["`\s]""", "", w) for w in _TOKEN.findall(statement)] + [";", ";"]
    levels, found = [_Level(_Query(None, set()), False, False)], []
    for i, word in enumerate(words[:-1]):
        before, after, level = words[i - 1] if i else ";", words[i + 1], levels[-1]
        if word == "(":
            # A name before AS stands for the query in the parentheses, from their end on.
            names = words[i - 2] if i > 1 and before == "as" else None
            levels.append(_Level(level.query, level.testing, level.wanted, names))
            level.wanted = False
        elif word == ")":
            if len(levels) > 1:
                closed = levels.pop()
                level = levels[-1]
                if closed.names:
                    level.query.named.add(closed.names)
                if closed.source and after not in _CLAUSES:
                    level.query.tables[words[i + 2] if after == "as" else after] = None
        elif word == "," and level.listing:
            level.wanted, level.testing = True, False
        elif word in _CLAUSES and after != "(" or word in ("select", "where", "on", "from", "join", "using", "values"):
            if word == "from" and before == "distinct":
                continue
            if word == "select":
                inside = len(levels) > 1 and level.query is levels[-2].query
                level.query = _Query(level.query, set()) if inside else _Query(level.query.outer, level.query.named)
            level.testing = word == "where" or (word == "on" and before != "distinct" and after != "conflict")
            level.wanted = word in _SOURCES
            level.listing = level.wanted or (level.listing and word in ("on", "left", "right", "inner", "full", "cross", "natural"))
        elif level.wanted and word not in ("only", "lateral"):
            level.wanted = False
            table = word.split(".")[-1]
            alias = words[i + 2] if after == "as" else after
            known = table if table in columns and after != "(" and not level.query.has_named(word) else None
            level.query.tables.setdefault(table, known)
            if alias not in _CLAUSES and alias.isidentifier():
                level.query.tables[alias] = known
        elif level.testing and after not in ("(", "?"):
            test = words[i + 2] if after == "not" and i + 2 < len(words) else after
            if before in _COMPARISONS or after in _COMPARISONS or test in _TESTS:
                found.append((level.query, word))

    tested = set()
    for query, name in found:
        *prefix, column = name.split(".")
        while query:
            if prefix:
                table = query.tables.get(prefix[-1])
                done = prefix[-1] in query.tables
            else:
                table = next((t for t in query.tables.values() if t and column in columns[t]), None)
                done = table is not None
            if done:
                if table and column in columns[table]:
                    tested.add((table, column))
                break
            query = query.outer
    return sorted(tested)


def index_candidates(statements: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """Columns that logged statements filter or join on, with the time those statements took.

    ``columns`` has the columns of each table of interest, its key first. Keys are
    left out, as they have an index already. Statements are first grouped by shape,
    so that each shape is read once, however often it ran.
    """
    bare = F.regexp_replace("query", rf"({STRING_LITERAL})|{BLOCK_COMMENT}|--[^\n]*", "$1 ")
    shapes = (
        statements.filter(F.col("query").isNotNull()).groupBy(statement_fingerprint(bare).alias("shape"))
        .agg(F.count(F.lit(1)).alias("statements"), F.sum("exec_ms").alias("total_ms"))
    )
    read = F.udf(lambda shape: tested_columns(shape, columns), "array<struct<table_name: string, column_name: string>>")
    keys = [f"{table}.{names[0]}" for table, names in columns.items()]
    return (
        shapes.select(F.inline(read("shape")), "statements", "total_ms")
        .filter(~F.concat_ws(".", "table_name", "column_name").isin(keys))
        .groupBy("table_name", "column_name").agg(F.sum("statements").alias("statements"), F.sum("total_ms").alias("total_ms"))
    )


def index_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return index_candidates(ex.statements, {name: ex.raw(name).columns for name in RETAIL_TABLES})
