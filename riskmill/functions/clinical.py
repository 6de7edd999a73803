"""Spark SQL expressions for clinical data: category encoding, bands and model features."""

from collections.abc import Mapping
from itertools import product
from string import Formatter
from typing import NamedTuple

from riskmill.cohort import INPUTS
from riskmill.functions.scalar import indicator, number, text, string_literals


class Category(NamedTuple):
    """A category of a text input, with its canonical stored value and accepted spellings."""

    stored: str
    spellings: tuple[str, ...]


# The two categories of each text input, indexed by their 0/1 code.
CATEGORIES_BY_CODE = {
    "sex": (Category("F", ("f", "female", "0")), Category("M", ("m", "male", "1"))),
    "is_smoking": (Category("NO", ("no", "0")), Category("YES", ("yes", "1"))),
}

# Age bands in years; the lower bound is exclusive and the upper bound inclusive.
AGE_BANDS = {
    "age_lt40": (0, 40),
    "age_40_50": (40, 50),
    "age_50_60": (50, 60),
    "age_60plus": (60, 100),
}

# World Health Organization BMI thresholds.
OVERWEIGHT_BMI = 25
OBESE_BMI = 30

PULSE_PRESSURE = "sys_bp - dia_bp"


def has_code(column: str, code: int, expr: str | None = None) -> str:
    """Check whether a text input matches the category with this code, ignoring case and padding.

    The spellings are short, so enumerating case variants is cheaper than lower-casing every value.
    """
    case_variants = (
        "".join(letters)
        for spelling in CATEGORIES_BY_CODE[column][code].spellings
        for letters in product(*zip(spelling, spelling.upper()))
    )
    return (
        f"trim({expr or column}) IN ({string_literals(dict.fromkeys(case_variants))})"
    )


def category_code(column: str) -> str:
    """Encode a text input as 0 or 1; unrecognised values become null."""
    return f"CASE WHEN {has_code(column, 0)} THEN 0D WHEN {has_code(column, 1)} THEN 1D END"


def stored_category(column: str, code: str) -> str:
    """Decode a 0/1 code to the cohort's canonical value; any other code becomes null."""
    zero_label, one_label = (
        text(category.stored) for category in CATEGORIES_BY_CODE[column]
    )
    return f"CASE {code} WHEN 0 THEN {zero_label} WHEN 1 THEN {one_label} END"


def in_age_band(age: str, band: str) -> str:
    """Check whether an age falls in the given band."""
    low, high = AGE_BANDS[band]
    return f"{age} > {low} AND {age} <= {high}"


def age_band(age: str) -> str:
    """Map an age to its band name, or null if it is outside all bands."""
    branches = " ".join(
        f"WHEN {in_age_band(age, band)} THEN {text(band)}" for band in AGE_BANDS
    )
    return f"CASE {branches} END"


def clamped_log1p(value: str) -> str:
    """Apply ln(1 + x) to reduce right skew. Negative values are clamped to 0; null stays null."""
    return f"log1p(IF({value} < 0, 0D, {value}))"


def power_transforms(value: str) -> dict[str, str]:
    """Return candidate skew-reducing transforms by name; each is null outside its domain."""
    return {
        "log": f"log1p({value})",
        "reciprocal": f"try_divide(1D, {value} + 1)",
        "square_root": f"IF({value} >= 0, sqrt({value}), NULL)",
        "power": f"IF({value} >= 0, power({value}, {number(1 / 1.2)}), NULL)",
    }


# Each feature is computed from a single row. Placeholders are inputs before any log transform.
_FEATURE_TEMPLATES = {
    "age": "double({age})",
    "education": "double({education})",
    "cigs_per_day": clamped_log1p("{cigs_per_day}"),
    "bp_meds": "double({bp_meds})",
    "prevalent_stroke": "double({prevalent_stroke})",
    "prevalent_hyp": "double({prevalent_hyp})",
    "diabetes": "double({diabetes})",
    "tot_chol": clamped_log1p("{tot_chol}"),
    "bmi": clamped_log1p("{bmi}"),
    "heart_rate": clamped_log1p("{heart_rate}"),
    "glucose": clamped_log1p("{glucose}"),
    "sex_m": indicator(has_code("sex", 1, "{sex}")),
    "is_smoking_yes": indicator(has_code("is_smoking", 1, "{is_smoking}")),
    "pulse_pressure": clamped_log1p("{sys_bp} - {dia_bp}"),
    "age_40_50": indicator(in_age_band("{age}", "age_40_50")),
    "age_50_60": indicator(in_age_band("{age}", "age_50_60")),
    "age_60plus": indicator(in_age_band("{age}", "age_60plus")),
    "is_obese": indicator(f"{{bmi}} >= {OBESE_BMI}"),
    "is_overweight": indicator(
        f"{{bmi}} >= {OVERWEIGHT_BMI} AND {{bmi}} < {OBESE_BMI}"
    ),
    "smoking_intensity": f"IF({has_code('is_smoking', 1, '{is_smoking}')}, {{cigs_per_day}}, 0D)",
}
FEATURES = tuple(_FEATURE_TEMPLATES)

# One-hot encoded columns, for which outlier bounds are not meaningful.
DUMMY_FEATURES = ("sex_m", "is_smoking_yes", "age_40_50", "age_50_60", "age_60plus")


def feature_formula(feature: str, inputs: Mapping[str, str] | None = None) -> str:
    """Build a feature's SQL expression; ``inputs`` overrides input columns with expressions."""
    input_exprs = {name: name for name in INPUTS} | dict(inputs or {})
    return _FEATURE_TEMPLATES[feature].format(**input_exprs)


def feature_sources(feature: str) -> list[str]:
    """Return the input columns that a feature is derived from."""
    fields = {
        field for _, field, _, _ in Formatter().parse(_FEATURE_TEMPLATES[feature])
    }
    return [name for name in INPUTS if name in fields]
