"""Census record schema, value bands, income label and protected groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenhand.functions.values import Bands, contains_flag, equals_flag

# Fields in source file order.
FIELDS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
)
SCALED_ATTRIBUTES = ("education_num", "capital_gain", "capital_loss", "hours_per_week")
NUMERIC_ATTRIBUTES = ("age", *SCALED_ATTRIBUTES)
NUMERIC_FIELDS = ("age", "fnlwgt", *SCALED_ATTRIBUTES)

# The sampling weight does not describe the person, so deduplication and models ignore it.
CONTENT_FIELDS = tuple(field for field in FIELDS if field != "fnlwgt")
ATTRIBUTES = tuple(field for field in CONTENT_FIELDS if field != "income")
TEXT_ATTRIBUTES = tuple(field for field in ATTRIBUTES if field not in NUMERIC_FIELDS)
TEXT_ATTRIBUTES_EXCEPT_SEX = tuple(field for field in TEXT_ATTRIBUTES if field != "sex")

# A counterfactual may change any attribute except sex and race.
IMMUTABLE_ATTRIBUTES = ("sex", "race")
MUTABLE_ATTRIBUTES = tuple(
    field for field in ATTRIBUTES if field not in IMMUTABLE_ATTRIBUTES
)

FIELDS_SCHEMA = ", ".join(
    f"{field} {'double' if field in NUMERIC_FIELDS else 'string'}" for field in FIELDS
)

# Source file headers that differ from the field names.
SOURCE_COLUMN_NAMES = {
    "education_num": "educational-num",
    "marital_status": "marital-status",
    "sex": "gender",
    "capital_gain": "capital-gain",
    "capital_loss": "capital-loss",
    "hours_per_week": "hours-per-week",
    "native_country": "native-country",
}

# Income labels, bands and value mappings for the human-readable table.
LOW_INCOME, HIGH_INCOME = "<=50K", ">50K"
AGE_BANDS = Bands(edges=(16, 35, 90), labels=("Young", "Aged"))
HOURS_BANDS = Bands(
    edges=(0.9, 25, 39, 40, 55, 100),
    labels=("PartTime", "MidTime", "FullTime", "OverTime", "BrainDrain"),
)
GENDER_NEUTRAL_RELATIONSHIPS = {"Husband": "Married", "Wife": "Married"}

# Value domains for randomized response, and the probability of reporting the true value.
SEXES = ("Male", "Female")
RANDOMIZED_RESPONSE_DOMAINS = {"age_band": AGE_BANDS.labels, "sex": SEXES}
TRUTH_PROBABILITY = 0.9


def income_label() -> Column:
    """Return 1 for high income, 0 for any other value, or null if income is missing."""
    return contains_flag("income", HIGH_INCOME)


def male_flag() -> Column:
    """Return 1 if sex is exactly ``Male``, 0 for any other value, or null if it is missing."""
    return equals_flag("sex", "Male")


def older_male_flag(
    male_col: str = "sex_male", older_col: str = "age_binary"
) -> Column:
    """Flag the intersectional group: 1 if both binary flags are set, null if either is null."""
    return F.col(male_col) * F.col(older_col)
