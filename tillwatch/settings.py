"""Tunable settings for the detectors, the checkout classifier and alerting."""

from dataclasses import dataclass

from tillwatch.vocabulary import CHANNELS


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class HybridSettings:
    """Settings for combining z-scores, mandatory rules and the isolation forest into a verdict.

    By default, each cycle scores its new rows without history: rolling features reset, and the
    most anomalous new row gets the maximum isolation forest score even in a single-row batch. With
    ``judge_in_context``, both use the full history, which works better for short cycles.
    """

    z_threshold: float = 2.5
    z_weight: float = 0.6
    warning_score: float = 0.5
    critical_score: float = 0.75
    frame_rows: int = 30
    judge_in_context: bool = False
    trees: int = 200
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.z_threshold > 0, "z_threshold must be positive")
        _require(0 <= self.z_weight <= 1, "z_weight must lie between 0 and 1")
        _require(
            self.warning_score <= self.critical_score,
            "warning_score exceeds critical_score",
        )
        _require(
            self.frame_rows >= 1 and self.trees >= 1,
            "frame_rows and trees must be positive",
        )


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for the four models, and the training quantiles used as alert thresholds.

    ``landmarks`` is the dimension of the SVM's kernel feature map. ``cell_visits`` is the number of
    cells that the cross-merchant approximate nearest neighbour search probes for each minute.
    Increasing either trades speed for accuracy; set ``cell_visits`` to 0 for an exact search.
    """

    trees: int = 200
    neighbours: int = 20
    contamination: float = 0.05
    landmarks: int = 512
    cell_visits: int = 8
    max_passes: int = 300
    warning_quantile: float = 0.75
    critical_quantile: float = 0.9
    refit_every: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            0 < self.contamination < 1,
            "contamination must lie strictly between 0 and 1",
        )
        _require(
            0 <= self.warning_quantile <= self.critical_quantile <= 1,
            "quantiles must rise from warning to critical, between 0 and 1",
        )
        _require(
            min(self.trees, self.neighbours, self.max_passes, self.refit_every) >= 1,
            "trees, neighbours, max_passes and refit_every must be positive",
        )
        _require(
            self.landmarks >= 1 and self.cell_visits >= 0,
            "too few landmarks or cell_visits",
        )


@dataclass(frozen=True)
class CheckoutSettings:
    """Thresholds for hourly sales, relative to the monthly average for that hour.

    An hour is considered normally busy if that average exceeds ``busy_sales``.
    """

    spike_ratio: float = 1.5
    weak_ratio: float = 0.5
    busy_sales: float = 3.0


@dataclass(frozen=True)
class AlertSettings:
    """Settings for alert filtering and channel routing.

    With ``retry_failed``, the next cycle re-enqueues failed deliveries in the outbox.
    """

    min_score: float = 0.5
    warning_channels: tuple[str, ...] = ("console", "email")
    critical_channels: tuple[str, ...] = ("console", "email")
    configured_channels: tuple[str, ...] = ("console", "email")
    retry_failed: bool = False

    def __post_init__(self) -> None:
        _require(
            set(self.configured_channels) <= set(CHANNELS),
            f"configured_channels must be among {', '.join(CHANNELS)}",
        )


@dataclass(frozen=True)
class StreamSettings:
    """Allowed lateness and state retention for streaming queries.

    A row is accepted if it arrives within ``lateness_seconds`` after its minute or hour window
    ends. The window closes once every source has delivered a row received ``disorder_seconds``
    after this deadline. Request IDs are retained for deduplication for the ``remember_for``
    interval, such as ``"1 day"``, or indefinitely if it is empty.
    """

    lateness_seconds: int = 600
    disorder_seconds: int = 60
    remember_for: str = ""

    def __post_init__(self) -> None:
        _require(
            min(self.lateness_seconds, self.disorder_seconds) >= 0, "a wait is negative"
        )
