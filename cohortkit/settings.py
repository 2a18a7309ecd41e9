"""Type and range constraints for training settings, used to validate both arguments and logged run parameters."""

import math
from dataclasses import dataclass
from numbers import Integral, Real

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from cohortkit.functions.text import parse_number, parse_whole_number


@dataclass(frozen=True)
class IntegerRange:
    """An integer between ``low`` and ``high`` inclusive, or None if ``optional``."""

    low: float = -math.inf
    high: float = math.inf
    optional: bool = False

    def accepts(self, value: object) -> bool:
        """Return whether the value has the expected type and is within bounds."""
        if value is None:
            return self.optional
        return (
            isinstance(value, Integral)
            and not isinstance(value, bool)
            and self.low <= value <= self.high
        )

    def fault(self, raw_value: Column) -> Column:
        """Return the error code (``type`` or ``range``) for a logged string value, or null if it is valid."""
        value = parse_whole_number(raw_value, "double")
        error_code = when(value.isNull(), "type").when(
            ~value.between(self.low, self.high), "range"
        )
        return (
            when(trim(raw_value) != "None", error_code) if self.optional else error_code
        )

    def __str__(self) -> str:
        bounds = "" if self.low == -math.inf else f" of at least {self.low}"
        bounds += "" if self.high == math.inf else f" and at most {self.high}"
        return f"{'None or ' if self.optional else ''}a whole number{bounds}"


@dataclass(frozen=True)
class NumberRange:
    """A finite number strictly between ``low`` and ``high``."""

    low: float
    high: float = math.inf

    def accepts(self, value: object) -> bool:
        """Return whether the value has the expected type and is within bounds."""
        return (
            isinstance(value, Real)
            and not isinstance(value, bool)
            and self.low < value < self.high
        )

    def fault(self, raw_value: Column) -> Column:
        """Return the error code (``type`` or ``range``) for a logged string value, or null if it is valid."""
        value = parse_number(raw_value)
        return when(value.isNull(), "type").when(
            (value <= self.low) | (value >= self.high), "range"
        )

    def __str__(self) -> str:
        return f"a number above {self.low}" + (
            "" if self.high == math.inf else f" and below {self.high}"
        )


# Allowed values for each training setting.
SETTING_CONSTRAINTS = {
    "test_size": NumberRange(0, 1),
    "random_state": IntegerRange(),
    "n_estimators": IntegerRange(10, 500),
    "max_depth": IntegerRange(1, optional=True),
    "C": NumberRange(0),
    "max_iter": IntegerRange(100),
}


def validate_settings(**settings: object) -> None:
    """Raise ``ValueError`` for the first setting that has the wrong type or is out of bounds."""
    for name, value in settings.items():
        if not SETTING_CONSTRAINTS[name].accepts(value):
            raise ValueError(
                f"{name} must be {SETTING_CONSTRAINTS[name]}, got {value!r}"
            )
