"""Registry of the named models run by the forecast and validation jobs."""

from collections.abc import Iterator, Mapping

from pyspark.ml import Estimator

from formcast.ml.ridge import Ridge
from formcast.ml.shrinkage import RunningMean, Shrinkage
from formcast.ml.terms import MAX_TERMS, STRONGEST_TERMS
from formcast.ml.trees import BoostedTrees, Forest
from formcast.sources.folders import validate_name

BOOSTED_MODELS = ("xgb", "xgb2", "xgb3")
SHRINKAGE_MODELS = (
    "simple_mean",
    "bayes_global_prior",
    "bayes_team_prior",
    "bayes_position_prior",
)

# Each player has only one season of training data, so much stronger penalties are worth trying.
PLAYER_PENALTIES = (1.0, 10.0, 100.0, 1000.0)

# Reports have one column per model, so model names must not collide with these columns.
_RESERVED_NAMES = ("fold", "id", "target", "prediction")


class ModelRegistry(Mapping[str, Estimator]):
    """A mapping of model names to estimators, in registration order."""

    def __init__(self, estimators: Mapping[str, Estimator] | None = None):
        self._estimators: dict[str, Estimator] = {}
        for name, estimator in (estimators or {}).items():
            self.register(name, estimator)

    def register(self, name: str, estimator: Estimator) -> "ModelRegistry":
        """Register an estimator. Its fitted model's ``transform`` must add ``prediction``."""
        taken_names = {*_RESERVED_NAMES, *(registered.lower() for registered in self)}
        if validate_name(name).lower() in taken_names:
            raise ValueError(f"The model name {name!r} is taken")
        self._estimators[name] = estimator
        return self

    def only(self, *names: str) -> "ModelRegistry":
        """Return a new registry containing only the named models."""
        if unknown := [name for name in names if name not in self]:
            raise ValueError(f"Unknown models {unknown}; choose from {list(self)}")
        return ModelRegistry({name: self[name] for name in names})

    def __getitem__(self, name: str) -> Estimator:
        return self._estimators[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._estimators)

    def __len__(self) -> int:
        return len(self._estimators)


def standard_models(max_terms: int = MAX_TERMS) -> ModelRegistry:
    """Return the eleven built-in models. Names are historical: ``polynomial_pca`` does not use PCA.

    ``max_terms`` limits the memory usage of the three ridge regressions; see :class:`Ridge`.
    """
    return ModelRegistry(
        {
            "xgb": BoostedTrees(trees=64, depth=1),
            "xgb2": BoostedTrees(trees=64, depth=2),
            "xgb3": BoostedTrees(trees=128, depth=2),
            "rf": Forest(trees=100, depth=3),
            "linear": Ridge(one_hot=True, max_terms=max_terms),
            "polynomial_pca": Ridge(products=True, max_terms=max_terms),
            "polynomial_fs": Ridge(
                products=True, keep=STRONGEST_TERMS, max_terms=max_terms
            ),
            "simple_mean": RunningMean(),
            "bayes_global_prior": Shrinkage("global"),
            "bayes_team_prior": Shrinkage("team"),
            "bayes_position_prior": Shrinkage("position"),
        }
    )


def player_models() -> ModelRegistry:
    """Return a registry containing ``linear_players``, the linear model with per-player effects."""
    ridge = Ridge(one_hot=True, per_player=True, penalties=PLAYER_PENALTIES)
    return ModelRegistry({"linear_players": ridge})
