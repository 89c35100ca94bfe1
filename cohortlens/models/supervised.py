"""Supervised model registry. To add a model, register its fitter here and list it in ``Task``."""

from collections.abc import Callable, Sequence
from functools import partial

from cohortlens.domain import BOOSTING, DEFAULTS, FOREST, LINEAR, LOGISTIC, Settings
from cohortlens.models.examples import Examples
from cohortlens.models.fitted import FittedModel
from cohortlens.models.linear import LinearModel
from cohortlens.models.trees import Boosting, Forest
from cohortlens.runtime import run_in_parallel

MODEL_FITTERS: dict[str, Callable[[Examples, Settings], FittedModel]] = {
    LOGISTIC: LinearModel.fit,
    LINEAR: LinearModel.fit,
    FOREST: Forest.fit,
    BOOSTING: Boosting.fit,
}


def fit_models(
    examples: Examples, model_names: Sequence[str], settings: Settings = DEFAULTS
) -> list[FittedModel]:
    """Fit the named models in parallel on the training set of ``examples``."""
    fits = [partial(MODEL_FITTERS[name], examples, settings) for name in model_names]
    return run_in_parallel(examples.rows.sparkSession, fits)
