"""Result shaping used by reports and panels: value filters, column
selection and renaming, constant labels, and the head of a sorted report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPS = {"<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__", "==": "__eq__", "!=": "__ne__"}


def filter_values(points: DataFrame, op: str, bound: float, col: str = "value") -> DataFrame:
    """Keep rows whose ``col`` compares with ``bound`` (``<``, ``<=``, ``>``, ...)."""
    return points.filter(getattr(F.col(col), _OPS[op])(F.lit(bound)))


def shape_result(df: DataFrame, keep: Sequence[str] | None = None,
                 rename: dict[str, str] | None = None, labels: dict[str, object] | None = None
                 ) -> DataFrame:
    """Keep (and order) columns, rename them, and add constant label columns."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(rename)
    if labels:
        out = out.withColumns({k: F.lit(v) for k, v in labels.items()})
    return out


def report_head(report: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in ascending key order."""
    return report.orderBy(*keys).limit(n)


def merge_sources(*frames: DataFrame) -> DataFrame:
    """Bag union by column name of frames whose column sets differ; a column a
    frame lacks is null.  No row is dropped or merged."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
