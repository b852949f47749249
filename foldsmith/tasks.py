"""Supported models and feature selectors for each task, as named in requests and run logs."""

CLASSIFICATION = "classification"
REGRESSION = "regression"
ALL = "all"

MODELS = {
    CLASSIFICATION: ("lda", "svm", "nn"),
    REGRESSION: ("linear", "rf", "xgb"),
}
SELECTORS = {
    CLASSIFICATION: ("none", "pca", "kmeans", "correlation", "ttest", "stepwise"),
    REGRESSION: ("none", "pca", "kmeans", "correlation", "lasso"),
}


def require_task(task: str) -> None:
    if task not in MODELS:
        raise ValueError(f"Unknown task {task!r}; choose one of {tuple(MODELS)}")
