"""Label scaling for model training, and its inverse transform."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log10, try_divide


@dataclass(frozen=True)
class LabelScale:
    """Label transform: ``plain``, ``log10`` or ``zscore`` (mean, population standard deviation)."""

    kind: str = "plain"
    mean: float = 0.0
    std: float = 1.0

    def __post_init__(self) -> None:
        if self.kind not in ("plain", "zscore", "log10"):
            raise ValueError(f"unknown label scale {self.kind!r}")

    def apply(self, label: Column) -> Column:
        """Scale a label. Returns null where undefined, such as when ``std`` is 0."""
        if self.kind == "zscore":
            return try_divide(label - self.mean, lit(self.std))
        return log10(label) if self.kind == "log10" else label

    def undo(self, value: Column) -> Column:
        """Inverse-transform a scaled value to the original label units."""
        if self.kind == "zscore":
            return value * self.std + self.mean
        return F.pow(10.0, value) if self.kind == "log10" else value


PLAIN = LabelScale()
