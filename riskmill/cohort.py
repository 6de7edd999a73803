"""The patient record: its columns and the role each one plays."""

SEED = 42

LABEL = "ten_year_chd"
CLASS_NAMES = ("No CHD", "CHD")

# The inputs of a record in table order, with their stored types.
INPUT_TYPES = {
    "age": "int",
    "education": "double",
    "sex": "string",
    "is_smoking": "string",
    "cigs_per_day": "double",
    "bp_meds": "double",
    "prevalent_stroke": "int",
    "prevalent_hyp": "int",
    "diabetes": "int",
    "tot_chol": "double",
    "sys_bp": "double",
    "dia_bp": "double",
    "bmi": "double",
    "heart_rate": "double",
    "glucose": "double",
}
INPUTS = tuple(INPUT_TYPES)
RECORD_COLUMNS = (*INPUTS, LABEL)

TEXT_INPUTS = ("sex", "is_smoking")
NUMERIC_INPUTS = tuple(name for name in INPUTS if name not in TEXT_INPUTS)
CONTINUOUS_INPUTS = (
    "age",
    "cigs_per_day",
    "tot_chol",
    "sys_bp",
    "dia_bp",
    "bmi",
    "heart_rate",
    "glucose",
)
CATEGORICAL_INPUTS = tuple(name for name in INPUTS if name not in CONTINUOUS_INPUTS)
BINARY_INPUTS = ("bp_meds", "prevalent_stroke", "prevalent_hyp", "diabetes")

# Gaps in these inputs are filled with a statistic learned from the cohort.
MEDIAN_IMPUTED_INPUTS = ("cigs_per_day", "tot_chol", "bmi", "heart_rate", "glucose")
MODE_IMPUTED_INPUTS = ("education", "bp_meds")
IMPUTED_INPUTS = tuple(
    name for name in INPUTS if name in MEDIAN_IMPUTED_INPUTS + MODE_IMPUTED_INPUTS
)

# The other numeric inputs are never filled, so a record that lacks one cannot be scored.
REQUIRED_INPUTS = tuple(name for name in NUMERIC_INPUTS if name not in IMPUTED_INPUTS)

IS_LABELLED = f"{LABEL} IN (0, 1)"
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_INPUTS)
