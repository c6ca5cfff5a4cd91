"""Mappings from raw user attributes to report labels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report age bands as (label, exclusive upper bound).
AGE_BANDS = (("0-17", 18), ("18-24", 25), ("25-30", 31), ("31-45", 46), ("46-60", 61))
OLDEST_BAND = "60+"
BAND_LABELS = (*(label for label, _ in AGE_BANDS), OLDEST_BAND)

# Gender codes used in the logs.
GENDERS = {0: "female", 1: "male"}

UNKNOWN = "unknown"


def first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition, or `default`."""
    (condition, label), *rest = cases
    case_expr = F.when(condition, label)
    for condition, label in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def gender_label(
    gender: Column, labels: Mapping[int, str] = GENDERS, fallback: str = "female"
) -> Column:
    """Map a gender code to its label. The published reports count null and unknown codes as female."""
    return first_match(
        ((gender == code, label) for code, label in labels.items()), fallback
    )


def age_band(
    age: Column,
    bands: Sequence[tuple[str, int]] = AGE_BANDS,
    oldest: str = OLDEST_BAND,
    missing: str | None = None,
) -> Column:
    """Map an age to its band label. Null ages fall into the oldest band unless a `missing` label is given."""
    cases = [(age < upper_bound, label) for label, upper_bound in bands]
    if missing is not None:
        cases.append((age.isNull(), missing))
    return first_match(cases, oldest)


def report_labels() -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces the raw `gender` and `age` columns with their labels."""
    return {"gender": gender_label(F.col("gender")), "age": age_band(F.col("age"))}
