"""Column roles of the hospital discharge record, as the charge model uses them."""

# The 14 columns that must hold plain non-negative whole numbers for a stay to be
# usable; their order is also the order in which a failing column is reported.
VALIDATED_NUMERICS = (
    "TOTCHG", "AGE", "AGE_NEONATE", "AMONTH", "AWEEKEND", "DIED", "DQTR",
    "ELECTIVE", "FEMALE", "HCUP_ED", "I10_NDX", "I10_NECAUSE", "I10_NPR", "LOS",
)

# Numeric and categorical model features, in the order they enter the feature vector.
NUMERIC_FEATURES = ("LOS",)
CATEGORICAL_FEATURES = ("I10_DX1", "I10_PR1", "HOSP_DIVISION")

KEY = "KEY_NIS"
HOSPITAL = "HOSP_NIS"
TARGET = "TOTCHG"
LABEL = "label"

# Cohort predicates read the first two diagnosis and procedure slots only.
FIRST_DIAGNOSIS, SECOND_DIAGNOSIS = "I10_DX1", "I10_DX2"
FIRST_PROCEDURE, SECOND_PROCEDURE = "I10_PR1", "I10_PR2"

# Default diagnosis text: ICD-10-CM Z38, liveborn infants by place of birth.
DEFAULT_DIAGNOSIS = "Z38"

# The same 14 columns in the order in which a record lists them.
NUMERICS_IN_RECORD_ORDER = (*VALIDATED_NUMERICS[1:], TARGET)

# Length of a clean fixed-width discharge line.
RECORD_LENGTH = 497

# Model settings: 15 boosting rounds with squared-error loss; a 70/30 split with seed 11.
BOOSTING_ROUNDS = 15
SPLIT_SEED = 11
TRAIN_FRACTION = 0.7
