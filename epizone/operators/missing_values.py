"""Missing-value policy that drops or imputes all nulls in the sparse training table."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from epizone.columns import (
    LATEST_MOBILITY,
    MOBILITY_COLUMNS,
    NEW_SUSPECTED,
    ZONE_DATE_KEY,
)
from epizone.operators.series import carry_forward
from epizone.operators.shaping import require_columns
from epizone.sources.folders import materialise

# Point-of-entry counts that are highly correlated with the number of people screened.
REDUNDANT_BORDER_COUNTS = (
    "total_poe_hand_washing",
    "total_poe_passed",
    "total_poe_refused_hand_washing",
    "total_poe_sanitised",
)
SUPERSEDED_MOBILITY = tuple(
    name for name in MOBILITY_COLUMNS.values() if name not in LATEST_MOBILITY
)
# Sparsely reported metrics; requiring them to be non-null would drop too many rows.
SECONDARY_METRICS = (
    "cumulative_confirmed_deaths",
    "cumulative_contacts_traced",
    "new_contacts_listed",
    "new_suspected_deaths",
)


@dataclass(frozen=True)
class MissingValuePolicy:
    """Rules for which columns are dropped, forward-filled or zero-filled.

    Attributes:
        redundant: Columns that duplicate another column's signal. They must exist, to catch source schema drift.
        national_prefix: Prefix of national-level columns, which carry no zone-level information.
        max_null_share: Columns whose null fraction exceeds this threshold are dropped.
        target: Target column, which is never dropped or imputed. Rows with a null target are dropped.
        cumulative_prefix: Prefix of cumulative columns, which are forward-filled from the last report.
        secondary: Columns that are dropped if still present.
        zero_prefix: Prefix of columns that are zero-filled, because a missing measurement means no traffic.
    """

    redundant: tuple[str, ...] = (*REDUNDANT_BORDER_COUNTS, *SUPERSEDED_MOBILITY)
    national_prefix: str = "national_"
    max_null_share: Fraction = Fraction(70, 100)
    target: str = NEW_SUSPECTED
    cumulative_prefix: str = "cumulative_"
    secondary: tuple[str, ...] = SECONDARY_METRICS
    zero_prefix: str = "mobility_short_trips_"

    def trim(self, df: DataFrame) -> DataFrame:
        """Drop redundant and national-level columns."""
        require_columns(df, self.redundant)
        return df.drop(
            *self.redundant, *_get_columns_with_prefix(df, self.national_prefix)
        )

    def is_too_sparse(
        self, n_null: int | Column, n_rows: int | Column
    ) -> bool | Column:
        """Check whether the null fraction exceeds the threshold, using exact arithmetic on integers or Columns."""
        return (
            n_null * self.max_null_share.denominator
            > n_rows * self.max_null_share.numerator
        )

    def sparse_columns(self, df: DataFrame) -> list[str]:
        """Return the columns left after ``trim`` that exceed the null threshold. Scans the data once."""
        candidate_columns = [
            name
            for name in self.trim(df).columns
            if name not in (*ZONE_DATE_KEY, self.target)
        ]
        n_rows, *non_null_counts = df.agg(
            count("*"), *(count(name) for name in candidate_columns)
        ).first()
        return [
            name
            for name, n_values in zip(candidate_columns, non_null_counts)
            if self.is_too_sparse(n_rows - n_values, n_rows)
        ]

    def steps(
        self, df: DataFrame, sparse_columns: Sequence[str], share_work: bool = False
    ) -> list[DataFrame]:
        """Return the input DataFrame followed by the result of each of the seven cleaning steps.

        Order matters: cumulative columns are forward-filled before rows with a null target are dropped, so values
        from those rows still propagate. Set ``share_work`` when evaluating all steps, to forward-fill only once.
        """
        trimmed_df = self.trim(df)
        dense_df = trimmed_df.drop(*sparse_columns)
        forward_filled_df = carry_forward(
            dense_df, _get_columns_with_prefix(dense_df, self.cumulative_prefix)
        )
        if share_work:
            forward_filled_df = materialise(forward_filled_df)
        labeled_df = forward_filled_df.dropna(subset=[self.target])
        primary_df = labeled_df.drop(*self.secondary)
        zero_filled_df = primary_df.fillna(
            0.0, subset=_get_columns_with_prefix(primary_df, self.zero_prefix)
        )
        return [
            df,
            trimmed_df,
            dense_df,
            forward_filled_df,
            labeled_df,
            primary_df,
            zero_filled_df,
            zero_filled_df.dropna(),
        ]

    def apply(
        self, df: DataFrame, sparse_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the DataFrame without nulls. Pass ``sparse_columns`` to reuse a precomputed list of columns to drop."""
        return self.steps(
            df, self.sparse_columns(df) if sparse_columns is None else sparse_columns
        )[-1]


def _get_columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [name for name in df.columns if name.startswith(prefix)]


DEFAULT_MISSING_VALUE_POLICY = MissingValuePolicy()
