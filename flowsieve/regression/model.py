"""The logistic regression model and its hyperparameters."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from flowsieve.layout import DEFAULT_THRESHOLD
from flowsieve.sources.tables import collect_model_rows
from flowsieve.workspace import create_local_dataframe

# Sentinel feature index for the intercept in weight tables.
INTERCEPT_INDEX = -1


@dataclass(frozen=True)
class Settings:
    """Hyperparameters that define the objective function and the iteration limit.

    The objective is mean log loss + reg_param * (elastic_net * sum|v| + (1 - elastic_net) / 2 *
    sum v^2), where v is a weight times its feature's sample standard deviation. The intercept is
    not penalised.
    """

    elastic_net: float
    fit_intercept: bool
    max_iter: int
    reg_param: float


SETTINGS_SCHEMA = (
    "elastic_net double, fit_intercept boolean, max_iter int, reg_param double"
)

# Hyperparameters for a run's baseline model, and the defaults to use when tuning is skipped.
UNTUNED_SETTINGS = Settings(
    elastic_net=0.8, fit_intercept=True, max_iter=10, reg_param=0.3
)
TUNED_SETTINGS = Settings(
    elastic_net=0.0, fit_intercept=True, max_iter=100, reg_param=0.01
)

# Grid search values (54 combinations).
ELASTIC_NETS = (0.0, 0.5, 1.0)
FIT_INTERCEPTS = (True, False)
MAX_ITERS = (10, 100, 250)
REG_PARAMS = (0.01, 0.5, 2.0)
TUNING_GRID = tuple(
    Settings(*values)
    for values in product(ELASTIC_NETS, FIT_INTERCEPTS, MAX_ITERS, REG_PARAMS)
)


@dataclass(frozen=True)
class LogisticModel:
    """A model with a weight for each of `features`, in raw units. Other features are ignored."""

    intercept: float
    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()
    threshold: float = DEFAULT_THRESHOLD

    @property
    def terms(self) -> list[tuple[int, float]]:
        """The (feature, weight) pairs with a nonzero weight."""
        return [
            (feature, weight)
            for feature, weight in zip(self.features, self.weights)
            if weight
        ]

    @property
    def nonzero_weights(self) -> int:
        return len(self.terms)

    def coefficients(self) -> str:
        """Format all weights as comma-separated 'feature:weight' pairs."""
        pairs = zip(self.features, self.weights)
        return ",".join(f"{feature}:{weight!r}" for feature, weight in pairs)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return a (`feature`, `weight`) row for the intercept and for each of `features`."""
        rows = [(INTERCEPT_INDEX, self.intercept), *zip(self.features, self.weights)]
        return create_local_dataframe(spark, rows, "feature int, weight double")


def load_models(
    models_df: DataFrame, weights_df: DataFrame
) -> dict[int, LogisticModel]:
    """Load models from the model and weight tables, keyed by ID. Orphaned weights are ignored."""
    weights_by_model = defaultdict(dict)
    for row in sorted(collect_model_rows(weights_df), key=lambda row: row.feature):
        weights_by_model[row.model_id][row.feature] = row.weight
    return {
        row.model_id: LogisticModel(
            row.intercept,
            tuple(weights_by_model[row.model_id]),
            tuple(weights_by_model[row.model_id].values()),
            row.threshold,
        )
        for row in sorted(collect_model_rows(models_df), key=lambda row: row.model_id)
    }
