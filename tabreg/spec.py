"""Column roles of a regression table."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns that enter a model.

    The feature vector is laid out as the one-hot blocks of ``categorical``
    (in order), then ``binary``, then ``numeric``. ``key`` names a stable
    row identifier used for reproducible sampling, splitting and folds.
    """

    categorical: tuple[str, ...]
    binary: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str
    key: str | None = None

    @property
    def training_columns(self) -> tuple[str, ...]:
        """Columns a row needs, non-null and not NaN, to be fit or charted."""
        return self.numeric + self.binary + (self.label,)

    @property
    def feature_columns(self) -> tuple[str, ...]:
        """Columns that must be present to build a feature vector."""
        return self.numeric + self.binary

    @property
    def dense_columns(self) -> tuple[str, ...]:
        """Non-categorical vector slots, in vector order."""
        return self.binary + self.numeric


# Raw numeric inputs of the GPA study, as exported.
RAW_NUMERIC = (
    "Age", "Grade", "SES_Quartile", "TestScore_Math", "TestScore_Reading",
    "TestScore_Science", "AttendanceRate", "StudyHours", "FreeTime", "GoOut",
)

# The study's roles: five categoricals, five 0/1 flags, twelve numeric
# columns (the last two derived) and the GPA label.
STUDY = FeatureSpec(
    categorical=("Gender", "Race", "ParentalEducation", "SchoolType", "Locale"),
    binary=("InternetAccess", "Extracurricular", "PartTimeJob", "ParentSupport", "Romantic"),
    numeric=RAW_NUMERIC + ("Stem_Ratio", "TestScore_AVG"),
    label="GPA",
    key="record_id",
)

# The 21 columns the study reads from its input, in profile order.
STUDY_INPUT_COLUMNS = STUDY.categorical + RAW_NUMERIC + STUDY.binary + (STUDY.label,)

# Integer-typed study columns; the rest of the numeric ones are doubles.
INT_COLUMNS = ("Age", "Grade", "SES_Quartile", "FreeTime", "GoOut") + STUDY.binary
DOUBLE_COLUMNS = (
    "TestScore_Math", "TestScore_Reading", "TestScore_Science",
    "AttendanceRate", "StudyHours", "GPA",
)
