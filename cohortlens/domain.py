"""Domain definitions: outcomes, bands, predictors, tasks and the names used in reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Ordinal categories in ascending order. Each value is encoded as its index.
OUTCOMES = ("Withdrawn", "Fail", "Pass", "Distinction")
DEPRIVATION_BANDS = (
    "0-10%",
    "10-20%",
    "20-30%",
    "30-40%",
    "40-50%",
    "50-60%",
    "60-70%",
    "70-80%",
    "80-90%",
    "90-100%",
)
AGE_BANDS = ("0-35", "35-55", "55<=")

PASSING_OUTCOMES = ("Pass", "Distinction")
MISSING_CATEGORY = "None"
# Feature vectors are dense. Higher cardinality suggests free text in a categorical column.
MAX_FEATURES = 10_000


@dataclass(frozen=True)
class Predictors:
    """Model input columns. ``prefixes`` overrides a categorical column's one-hot prefix."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    prefixes: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]


# Scores, submission counts, the unregistration date and the submission date are excluded to
# prevent target leakage.
ENROLMENT_PREDICTORS = Predictors(
    numeric=(
        "num_of_prev_attempts",
        "studied_credits",
        "date_registration",
        "imd_ord",
        "age_ord",
        "vle_total_clics",
        "vle_interacciones",
        "vle_sitios",
    ),
    categorical=("gender", "region", "highest_education", "disability"),
)
COHORT_PREDICTORS = Predictors(
    numeric=(
        "weight",
        "num_of_prev_attempts",
        "vle_total_clics",
        "vle_sesiones",
        "vle_sitios",
    ),
    categorical=("assessment_type",),
    prefixes={"assessment_type": "atype"},
)

CLASS_TARGETS = ("target_bin", "target_ord")
STUDY_VARIABLES = (*ENROLMENT_PREDICTORS.numeric, *CLASS_TARGETS, "score_medio")

# Model names in tie-break order, simplest first.
LOGISTIC = "logistic_regression"
LINEAR = "linear_regression"
FOREST = "random_forest"
BOOSTING = "gradient_boosting"
MODEL_ORDER = (LOGISTIC, LINEAR, FOREST, BOOSTING)


@dataclass(frozen=True, eq=False)
class Task:
    """A prediction task. ``metrics`` maps each reported name to its underlying metric."""

    name: str
    short_name: str
    target: str
    metrics: Mapping[str, str]
    n_classes: int = 0
    class_names: tuple[str, ...] = ()
    export_columns: tuple[str, str] = ("y_test", "y_pred")

    @property
    def is_classification(self) -> bool:
        return self.n_classes > 0

    @property
    def is_binary(self) -> bool:
        return self.n_classes == 2

    @property
    def linear_model(self) -> str:
        return LOGISTIC if self.is_classification else LINEAR

    @property
    def models(self) -> tuple[str, ...]:
        return (self.linear_model, FOREST, BOOSTING)

    @property
    def selection_metric(self) -> str:
        return "f1_macro" if self.is_classification else "r2"


_CLASS_METRICS = {
    name: name
    for name in ("precision_macro", "recall_macro", "f1_macro", "accuracy", "roc_auc")
}

# Report consumers depend on these task, class, metric and column names.
PASS_FAIL = Task(
    "clasificacion_binario",
    "binario",
    target="target_bin",
    metrics={**_CLASS_METRICS, "mse": "mse", "r2": "r2"},
    n_classes=2,
    class_names=("no_aprueba", "aprueba"),
)
OUTCOME = Task(
    "clasificacion_ordinal",
    "ordinal",
    target="target_ord",
    metrics=_CLASS_METRICS,
    n_classes=len(OUTCOMES),
    class_names=OUTCOMES,
)
SCORE = Task(
    "regresion_score",
    "regresion",
    target="score_medio",
    metrics={"mse": "mse", "rmse": "rmse", "r2": "r2"},
)
COMPLETION = Task(
    "pi2",
    "pi2",
    target="y",
    metrics={**_CLASS_METRICS, "msePI2": "mse", "r2PI2": "r2"},
    n_classes=2,
    export_columns=("y_research_test", "y_research_pred"),
)
MAIN_TASKS = (PASS_FAIL, OUTCOME, SCORE)
TASKS = (*MAIN_TASKS, COMPLETION)
CLASSIFICATION_TASKS = tuple(task for task in TASKS if task.is_classification)
BINARY_TASKS = tuple(task for task in TASKS if task.is_binary)


@dataclass(frozen=True)
class Settings:
    """Train/test split settings and model hyperparameters for a study.

    Trees evaluate up to ``tree_bins`` - 1 split thresholds per numeric feature. MLlib computes them
    as quantiles of a seeded sample of max(10,000, ``tree_bins`` squared) training rows. For large
    tables they are quantiles of the full training set. Exceeding ``max_features`` features raises
    an error.
    """

    seed: int = 42
    test_share: float = 0.25
    encode_from_train: bool = False
    max_features: int = MAX_FEATURES
    tree_bins: int = 32
    forest_trees: int = 200
    forest_depth: int = 12
    boosting_stages: int = 100
    boosting_depth: int = 3
    learning_rate: float = 0.1
    solver_iterations: int = 1000
    segment_counts: tuple[int, ...] = (2, 3, 4)
    kmeans_starts: int = 10
    kmeans_iterations: int = 300
    exact_silhouette: bool = False


DEFAULTS = Settings()
