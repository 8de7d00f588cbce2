"""Right-closed value bands with labels, and their sort rank.

A band definition holds ascending upper edges and one more label than edges.
A value goes to the first band whose edge it does not exceed; values above
the last edge, and NaN (which Spark orders above every number), go to the
last band. NULL goes to the first band, the catch-all. Label and rank come
from the same definition, so they can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("need exactly one more label than edges")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("edges must ascend")

    def label(self, col: Column | str) -> Column:
        """Band label of each value; edges compare as doubles."""
        c = (F.col(col) if isinstance(col, str) else col).cast("double")
        expr = F.lit(self.labels[-1])
        for edge, label in reversed(list(zip(self.edges, self.labels[:-1]))):
            expr = F.when(c <= F.lit(float(edge)), F.lit(label)).otherwise(expr)
        return F.when(c.isNull(), F.lit(self.labels[0])).otherwise(expr)

    def rank(self, label_col: Column | str) -> Column:
        """Ordinal of a label, 1 for the lowest band; unknown labels rank 1."""
        c = F.col(label_col) if isinstance(label_col, str) else label_col
        return F.greatest(F.array_position(F.array(*[F.lit(x) for x in self.labels]), c),
                          F.lit(1)).cast("int")


# Popularity bands, lowest first: up to 20, (20, 40], (40, 60], (60, 80],
# (80, 90], above 90.
POPULARITY = Bands(
    edges=(20, 40, 60, 80, 90),
    labels=("Low", "Medium", "High", "Very High", "Hits", "Top Hits"),
)

# Instrumentalness bands, lowest first: up to 0.2, (0.2, 0.4], (0.4, 0.6],
# (0.6, 0.8], above 0.8.
INSTRUMENTALNESS = Bands(
    edges=(0.2, 0.4, 0.6, 0.8),
    labels=("Mostly Vocal", "Slightly Instrum.", "Balanced", "Mostly Instrum.", "Instrumental"),
)
