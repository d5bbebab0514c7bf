"""Frozen job parameters with the defaults of the change-prediction workflow."""

from __future__ import annotations

from dataclasses import dataclass

# File extensions that count as source code (compared case-insensitively).
CODE_EXTENSIONS = (".py", ".java", ".js", ".ts", ".go", ".rb", ".php", ".cs", ".cpp", ".c")

# The six raw metrics of a panel row, in report order.
RAW_METRICS = (
    "changes_count",
    "lines_added",
    "lines_removed",
    "churn",
    "complexity_sum",
    "n_authors",
)

# Columns trimmed at a high quantile, in the order the trim rounds run.
TRIM_COLUMNS = ("changes_count", "lines_added", "lines_removed", "churn", "complexity_sum")

# Metrics that get a ln(1 + max(x, 0)) companion column.
LOG_COLUMNS = ("changes_count", "churn", "complexity_sum", "n_authors")

# The twelve model features, in training order.
FEATURES = RAW_METRICS + (
    "churn_per_change",
    "added_removed_ratio",
    "changes_count_log",
    "churn_log",
    "complexity_sum_log",
    "n_authors_log",
)

PANEL_KEYS = ("repo", "file", "window_start", "window_end")
LABEL = "will_change"


@dataclass(frozen=True)
class PanelConfig:
    """Sliding-window parameters of the file-window panel.

    ``history_days`` of history are followed by ``future_days`` of future; the
    window start steps by ``stride_days``.  Only the earliest ``max_windows``
    windows of a repository are kept (empty ones count), and each window keeps
    its ``max_files`` most changed files.  ``None`` disables a limit.
    """

    history_days: int = 90
    future_days: int = 30
    stride_days: int = 30
    max_windows: int | None = 40
    max_files: int | None = 5000
    code_extensions: tuple[str, ...] = CODE_EXTENSIONS


@dataclass(frozen=True)
class TrimConfig:
    """Outlier trimming of the cleaned panel: keep rows at or below ``quantile``."""

    quantile: float = 0.995
    columns: tuple[str, ...] = TRIM_COLUMNS
    min_changes: int = 1


@dataclass(frozen=True)
class PullRequestConfig:
    """Parameters of the pull-request feature job.

    Keywords match anywhere in the text, ignoring case.  ``as_of`` is the
    time pull-request ages are measured to; ``None`` takes the latest
    ``updated_at`` of the current table.  ``repo_vocab`` lists the
    repositories that get an indicator; ``None`` takes the ``top_repos`` with
    the most current pull requests.
    """

    as_of: str | None = None
    intense_at: int = 10
    feature_keywords: tuple[str, ...] = ("feat", "feature", "add", "implement", "support")
    fix_keywords: tuple[str, ...] = ("fix", "bug", "patch", "hotfix", "resolve")
    refactor_keywords: tuple[str, ...] = ("refactor", "cleanup", "clean up", "restructure", "simplify")
    security_keywords: tuple[str, ...] = ("security", "auth", "crypt", "password", "token", "secret", "permission")
    financial_keywords: tuple[str, ...] = ("payment", "billing", "invoice", "price", "wallet", "transaction", "money")
    small_body_max: int = 500
    medium_body_max: int = 2000
    many_files_at: int = 20
    top_authors: int = 20
    top_repos: int = 7
    repo_vocab: tuple[str, ...] | None = None
    # Weights of the risk reasons in the rule score, and the normalised score
    # at or above which a pull request is labelled risky.
    rule_weights: tuple[tuple[str, float], ...] = (
        ("many_files", 2.0),
        ("touches_financial", 3.0),
        ("touches_security", 3.0),
        ("many_comments", 1.0),
        ("title_financial", 2.0),
        ("title_security", 2.0),
    )
    risky_at: float = 0.5
