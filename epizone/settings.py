"""Outbreak-specific job configuration: dates, place names and model options."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col

from epizone.models.one_class import N_LANDMARKS


@dataclass(frozen=True)
class Settings:
    """Job parameters that cannot be derived from the input tables.

    Attributes:
        window_start: First day of the training window, the period with dense reporting.
        window_end: Last day of the training window, inclusive.
        anomaly_split: Train/test split date for the anomaly model, which is trained on earlier dates.
        onset_split: Train/test split date for the onset classifiers, which are trained on earlier dates.
        cutover: Lines received before this timestamp are history; the rest form the incoming batch.
        epicentre: The zone to which travel times are measured.
        country: The name under which national figures are reported.
        exclude_self: Whether proximity features in the training tables consider only other zones. If false,
            proximity is 0 for every zone that has cases of its own.
        n_landmarks: Number of training rows used as landmarks by the anomaly model. Narrow kernels benefit from more.
        daily_build_dir: The ``out_dir`` of a completed daily build. If set, the profiling and anomaly jobs read
            its tables instead of reprocessing the raw lines.
    """

    window_start: date = date(2026, 5, 14)
    window_end: date = date(2026, 5, 29)
    anomaly_split: date = date(2026, 5, 26)
    onset_split: date = date(2026, 7, 1)
    cutover: datetime = datetime(2026, 7, 15, tzinfo=timezone.utc)
    epicentre: str = "Zandoru"
    country: str = "PAYS"
    exclude_self: bool = True
    n_landmarks: int = N_LANDMARKS
    daily_build_dir: str | None = None

    def __post_init__(self) -> None:
        if self.window_end < self.window_start:
            raise ValueError(
                f"The training window ends on {self.window_end}, before it starts"
            )

    def in_window(self) -> Column:
        """Return a predicate for rows whose ``date`` is within the training window."""
        return col("date").between(self.window_start, self.window_end)


DEFAULT_SETTINGS = Settings()
