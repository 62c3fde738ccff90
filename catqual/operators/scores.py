"""The eleven quality scores as Column expressions over a table of datasets.

Six are measured: completeness, freshness, traceability, uniqueness,
availability and portability. Credibility, conformity, understandability,
consistency and accuracy are placeholders that score 10 unless the caller
passes its own Column.

All arithmetic is on longs with truncating ``div``: a penalty under 10% still
scores 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catqual.functions.columns import div

PLACEHOLDERS = ("credibility", "conformity", "understandability", "consistency", "accuracy")


def clamp(score: Column, lo: int = 0, hi: int = 10) -> Column:
    return F.when(score.isNull(), score).otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), score)))


def completeness(declared: Column, rows: Column, cols: Column, missing: Column,
                 min_rows: int = 50, clamp_score: bool = True) -> Column:
    """0 when fewer than ``min_rows`` declared rows or no cells, else
    10 - (10 * missing) div (rows * cols).

    Pass the observed row count as ``rows`` for the default score, or the
    declared count for the original run's score."""
    penalty = div(F.lit(10) * missing, rows * cols)
    score = F.lit(10) - penalty
    if clamp_score:
        score = clamp(score)
    gated = (F.when(F.coalesce(declared < min_rows, F.lit(True)), 0)
             .when((rows <= 0) | (cols <= 0), 0)
             .otherwise(score))
    return gated.cast("int")


def uniqueness(rows: Column, in_duplicates: Column, clamp_score: bool = True) -> Column:
    """10 - (10 * rows in duplicate groups) div rows; 10 for an empty dataset."""
    score = F.lit(10) - div(F.lit(10) * in_duplicates, rows)
    if clamp_score:
        score = clamp(score)
    return F.when(F.coalesce(rows, F.lit(0)) == 0, 10).otherwise(score).cast("int")


def availability(freshness: Column, is_public: Column | None = None) -> Column:
    """(freshness + 10) div 2 for public datasets, (freshness + 0) div 2 otherwise."""
    base = F.lit(10) if is_public is None else F.when(is_public, 10).otherwise(0)
    return div(freshness + base, 2).cast("int")


def portability(completeness_score: Column, conformity: Column | None = None) -> Column:
    """(completeness + conformity) div 2, truncated toward zero."""
    conformity = F.lit(10) if conformity is None else conformity
    return div(completeness_score + conformity, 2).cast("int")


def placeholder(name: str, overrides: dict[str, Column] | None = None) -> Column:
    if overrides and name in overrides:
        return overrides[name].cast("int")
    return F.lit(10).cast("int")


# Column names and types of the report file the original run wrote, in order.
LEGACY_COLUMNS = [
    ("Temporal", "uid", "string"),
    ("Entidad", "owner", "string"),
    ("Categoria", "category", "string"),
    ("Conjunto_Datos", "name", "string"),
    ("Registros", "declared_rows", "string"),
    ("Fecha_actualización", "updated_on", "date"),
    ("Completitud", "completeness", "int"),
    ("Credibilidad", "credibility", "int"),
    ("Actualidad", "freshness", "int"),
    ("Trazabilidad", "traceability", "int"),
    ("Disponibilidad", "availability", "int"),
    ("Conformidad", "conformity", "int"),
    ("Comprensibilidad", "understandability", "int"),
    ("Portabilidad", "portability", "int"),
    ("Consistencia", "consistency", "int"),
    ("Exactitud", "accuracy", "int"),
    ("Unicidad", "uniqueness", "int"),
]


def to_legacy(report):
    """The report under the original file's column names and types (the declared
    row count as text), for consumers of that file."""
    return report.select(*[F.col(ours).cast(kind).alias(legacy)
                           for legacy, ours, kind in LEGACY_COLUMNS])


def combine(*reports):
    """Union of reports (batches of one run, or runs), matched by column name."""
    out = reports[0]
    for other in reports[1:]:
        out = out.unionByName(other)
    return out
