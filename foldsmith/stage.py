"""Column roles and base classes for the library's ``pyspark.ml`` pipeline stages."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from foldsmith.errors import NotFittedError
from foldsmith.functions.columns import numeric_columns, string_columns


@dataclass(frozen=True)
class Roles:
    """The target, ID and ignored columns. All other columns are treated as features.

    ``id`` must be a unique, non-null integer. It defines row order and seeds all random sampling, so results are
    independent of partitioning and task retries, up to floating-point rounding.
    """

    target: str = "label"
    id: str = "row_id"
    ignored: tuple[str, ...] = ()

    def features(self, df: DataFrame) -> list[str]:
        reserved = {self.target, self.id, *self.ignored}
        return [name for name in df.columns if name not in reserved]

    def numeric(self, df: DataFrame) -> list[str]:
        return numeric_columns(df, self.features(df))

    def strings(self, df: DataFrame) -> list[str]:
        return string_columns(df, self.features(df))


@dataclass(eq=False)
class Stage(Estimator):
    """Base class for estimators. ``fit`` runs Spark jobs and returns a :class:`FittedStage`."""

    roles: Roles = Roles()

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotFittedError(
            f"{type(self).__name__} is not fitted: call fit() and use the model it returns"
        )


@dataclass(eq=False)
class FittedStage(Model):
    """Base class for models fitted by a :class:`Stage`. ``transform`` is lazy and processes rows independently."""

    def __post_init__(self) -> None:
        Model.__init__(self)
