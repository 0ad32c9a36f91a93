"""Common shape of an ingest: parsed rows plus a validity flag and a rejection reason.

An ingest keeps every input row in one DataFrame with ``_valid`` and ``_reason`` columns, so that
accepted rows, quarantined rows and the counters all come from one pass over the input. Writing
stores both kinds in one table partitioned by ``ingest_status`` (``valid`` / ``rejected``): one
scan, one write, and readers of either side prune to their folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

VALID = "_valid"
REASON = "_reason"


@dataclass
class Ingested:
    """Result of parsing a raw line table.

    ``parsed`` holds every input row: the key columns, the typed columns, the raw ``value``,
    ``_valid`` and ``_reason``. ``columns`` are the typed output columns of a valid row.
    """

    parsed: DataFrame
    columns: list[str]
    keys: list[str] = field(default_factory=lambda: ["file", "line"])

    @property
    def valid(self) -> DataFrame:
        """Accepted rows: keys and typed columns."""
        return self.parsed.where(F.col(VALID)).select(*self.keys, *self.columns)

    @property
    def rejected(self) -> DataFrame:
        """Quarantined rows: keys, the raw value and the reason."""
        return (self.parsed.where(~F.col(VALID))
                .select(*self.keys, "value", F.col(REASON).alias("reason")))

    def counted(self, name: str) -> tuple[DataFrame, Observation]:
        """``parsed`` with an observation of lines read, accepted and rejected, collected by
        whichever action runs over the returned DataFrame."""
        obs = Observation(name)
        df = self.parsed.observe(
            obs,
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col(VALID)).alias("accepted"),
            F.count_if(~F.col(VALID)).alias("rejected"),
        )
        return df, obs

    def write(self, path: str, mode: str = "errorifexists", name: str = "ingest") -> dict[str, int]:
        """Write accepted and quarantined rows in one pass; return the read/accepted/rejected
        counts measured by that pass."""
        df, obs = self.counted(name)
        self._stored(df).write.mode(mode).partitionBy("ingest_status").parquet(path)
        return dict(obs.get)

    def read(self, path: str) -> tuple[DataFrame, DataFrame]:
        """(accepted rows, quarantined rows) of this parse as ``write`` stored them, also if there are none."""
        table = self.parsed.sparkSession.read.schema(self._stored(self.parsed).schema).parquet(path)
        return _sides(table, self.columns, self.keys)

    def _stored(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.when(F.col(VALID), F.lit("valid")).otherwise(F.lit("rejected"))
            .alias("ingest_status"),
            *self.keys,
            *[F.when(F.col(VALID), F.col(c)).alias(c) for c in self.columns],
            F.when(~F.col(VALID), F.col("value")).alias("value"),
            F.when(~F.col(VALID), F.col(REASON)).alias("reason"),
        )


def read_ingested(spark, path: str, columns: list[str], keys: list[str] | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Read back a table written by ``Ingested.write``: (accepted rows, quarantined rows)."""
    return _sides(spark.read.parquet(path), columns, keys or ["file", "line"])


def _sides(df: DataFrame, columns: list[str], keys: list[str]) -> tuple[DataFrame, DataFrame]:
    valid = df.where(F.col("ingest_status") == "valid").select(*keys, *columns)
    rejected = df.where(F.col("ingest_status") == "rejected").select(*keys, "value", "reason")
    return valid, rejected


def _quote(name: str) -> str:
    return f"`{name}`"


def with_fields(lines: DataFrame, keys: list[str], fields_sql: str) -> DataFrame:
    """``lines`` with its keys, ``value`` and the split fields as one array column ``_f``.

    ``fields_sql`` is the SQL text of the split. The array is produced by a one-element
    ``explode``: a filter on columns derived from ``_f`` can then not be pushed below the split, so
    the split runs once per line instead of once per field check.
    """
    return lines.selectExpr(*[_quote(k) for k in keys], "value",
                            f"explode(array({fields_sql})) AS _f")


def with_struct(staged: DataFrame, name: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Add column ``name``: a struct of (field, SQL text) values computed once per row behind a
    one-row generator, so that later filters and projections read the values instead of
    re-evaluating their expressions."""
    body = ", ".join(f"'{field}', {sql}" for field, sql in fields)
    return staged.selectExpr("*", f"explode(array(named_struct({body}))) AS {name}")


def finish_parse(staged: DataFrame, keys: list[str], typed: list[str],
                 checks: list[tuple[str, str]], columns: list[str]) -> "Ingested":
    """Attach the validity flag and reason to a staged parse and build the ``Ingested``.

    ``typed`` are SQL select items of the output columns; ``checks`` are (condition that must
    hold, message) pairs in SQL text. The reason is computed behind a one-row generator too:
    filters on validity then test a single column, instead of carrying the whole check expression
    through every column alias (which makes the optimizer's constraint inference grow with the
    square of the layout's width). Building the plan from SQL text keeps it to a few calls into
    the JVM however wide the layout is.
    """
    reason = "CASE " + " ".join(f"WHEN NOT ({ok}) THEN '{msg}'" for ok, msg in checks) + " END"
    staged = with_struct(staged, "_c", [("reason", reason)])
    parsed = staged.selectExpr(*[_quote(k) for k in keys], "value", *typed,
                               f"_c.reason IS NULL AS {VALID}", f"_c.reason AS {REASON}")
    return Ingested(parsed, columns, keys)
