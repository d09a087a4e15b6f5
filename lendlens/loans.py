"""Constants for the loan tables: column groups, reporting codes and business thresholds."""

APPLICATION_ID = "application_id"
LOAN_ID = "loan_id"
LENDER = "lei"
ACTION = "action_taken"
OUTCOME = "loan_approved"
HAS_CO_APPLICANT = "has_co_applicant"
LOAN_TO_VALUE = "loan_to_value_ratio"

# Scoring output columns.
PROBABILITY = "predicted_probability_approved"
DECISION = "predicted_label_custom_threshold"
THRESHOLD = "custom_threshold"

# Action codes of decided applications: originated, approved but not accepted, denied.
APPROVED_ACTIONS = (1, 2)
DENIED_ACTIONS = (3,)

# Numeric columns of the loan register retained for analysis.
MEASURES = (
    "loan_amount",
    "property_value",
    "income",
    "loan_term",
    "tract_population",
    "tract_minority_population_percent",
    "ffiec_msa_md_median_family_income",
    "tract_to_msa_income_percentage",
    "tract_owner_occupied_units",
    "tract_median_age_of_housing_units",
)

# Categorical columns retained for analysis. Codes stay strings, so 01 and 1 are distinct.
CODES = (
    "derived_msa_md",
    "state_code",
    "county_code",
    "conforming_loan_limit",
    "preapproval",
    "loan_type",
    "loan_purpose",
    "lien_status",
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "occupancy_type",
    "applicant_credit_score_type",
    "co_applicant_credit_score_type",
    "applicant_age",
    "co_applicant_age",
)

KEPT_COLUMNS = (ACTION, *MEASURES, *CODES)

# The remaining register columns, in source order. They are irrelevant, describe protected
# attributes, or cause target leakage (pricing, denial reasons).
UNUSED_COLUMNS = (
    "activity_year",
    "lei",
    "census_tract",
    "derived_loan_product_type",
    "derived_dwelling_category",
    "derived_ethnicity",
    "derived_race",
    "derived_sex",
    "purchaser_type",
    "loan_to_value_ratio",
    "interest_rate",
    "rate_spread",
    "hoepa_status",
    "total_loan_costs",
    "total_points_and_fees",
    "origination_charges",
    "discount_points",
    "lender_credits",
    "prepayment_penalty_term",
    "intro_rate_period",
    "negative_amortization",
    "interest_only_payment",
    "balloon_payment",
    "other_nonamortizing_features",
    "construction_method",
    "manufactured_home_secured_property_type",
    "manufactured_home_land_property_interest",
    "total_units",
    "multifamily_affordable_units",
    "debt_to_income_ratio",
    "applicant_ethnicity_1",
    "applicant_ethnicity_2",
    "applicant_ethnicity_3",
    "applicant_ethnicity_4",
    "applicant_ethnicity_5",
    "co_applicant_ethnicity_1",
    "co_applicant_ethnicity_2",
    "co_applicant_ethnicity_3",
    "co_applicant_ethnicity_4",
    "co_applicant_ethnicity_5",
    "applicant_ethnicity_observed",
    "co_applicant_ethnicity_observed",
    "applicant_race_1",
    "applicant_race_2",
    "applicant_race_3",
    "applicant_race_4",
    "applicant_race_5",
    "co_applicant_race_1",
    "co_applicant_race_2",
    "co_applicant_race_3",
    "co_applicant_race_4",
    "co_applicant_race_5",
    "applicant_race_observed",
    "co_applicant_race_observed",
    "applicant_sex",
    "co_applicant_sex",
    "applicant_sex_observed",
    "co_applicant_sex_observed",
    "applicant_age_above_62",
    "co_applicant_age_above_62",
    "submission_of_application",
    "initially_payable_to_institution",
    "aus_1",
    "aus_2",
    "aus_3",
    "aus_4",
    "aus_5",
    "denial_reason_1",
    "denial_reason_2",
    "denial_reason_3",
    "denial_reason_4",
    "tract_one_to_four_family_homes",
)

AGE_COLUMNS = ("applicant_age", "co_applicant_age")
PLACE_COLUMNS = ("derived_msa_md", "state_code", "county_code")

# Missing-value tokens: those the register itself uses, all variants that lenders use, and an
# extended set for modelling, which also treats undetermined values (U) as missing.
REGISTER_BLANKS = ("", "NA")
BLANK_TOKENS = ("", "NA", "N/A", "na", "n/a", "NULL", "null", "None", "none")
UNKNOWN_TOKENS = (*BLANK_TOKENS, "U", "u", "nan", "NaN")

# Placeholders in numeric columns that the lender is exempt from reporting.
EXEMPT_TOKENS = ("Exempt", "exempt", "EXEMPT")

# Numeric columns where the string "0" is a sentinel for an unknown area.
ZERO_CODED_MEASURES = (
    "ffiec_msa_md_median_family_income",
    "tract_to_msa_income_percentage",
)

# Sentinel codes and the readable labels that replace them.
EXEMPT = "Exempt"
NOT_APPLICABLE = "Not_applicable"
NO_CO_APPLICANT = "No_co_applicant"
SENTINEL_LABELS = {
    "reverse_mortgage": {"1111": EXEMPT},
    "open_end_line_of_credit": {"1111": EXEMPT},
    "business_or_commercial_purpose": {"1111": EXEMPT},
    "applicant_credit_score_type": {"1111": EXEMPT},
    "co_applicant_credit_score_type": {"10": NO_CO_APPLICANT, "1111": EXEMPT},
    "applicant_age": {"8888": NOT_APPLICABLE, "9999": NO_CO_APPLICANT},
    "co_applicant_age": {"8888": NOT_APPLICABLE, "9999": NO_CO_APPLICANT},
}

# Either code indicates that there is no co-applicant.
NO_CO_APPLICANT_CODES = {
    "co_applicant_age": "9999",
    "co_applicant_credit_score_type": "10",
}

# Credit score types that the reporting rules do not define.
INVALID_SCORE_TYPES = ("11", "12", "13", "14", "15")

# Default code descriptions, for data that has no label lookup table.
_SCORING_MODELS = {
    "1": "Equifax Beacon 5.0",
    "2": "Experian Fair Isaac Risk Model v2",
    "3": "TransUnion FICO Risk Score Classic 04",
    "4": "TransUnion FICO Risk Score Classic 98",
    "5": "VantageScore 2.0",
    "6": "VantageScore 3.0",
    "7": "More than one credit scoring model",
    "8": "Other credit scoring model",
    "9": "Not applicable",
    EXEMPT: "Exempt",
}
CODE_DESCRIPTIONS = {
    OUTCOME: {"0": "Denied", "1": "Approved"},
    HAS_CO_APPLICANT: {"0": "No co-applicant", "1": "Has co-applicant"},
    "conforming_loan_limit": {
        "C": "Conforming",
        "NC": "Non-conforming",
        "U": "Undetermined",
        "NA": "Not applicable",
        "Unknown": "Unknown",
    },
    "preapproval": {"1": "Preapproval requested", "2": "Preapproval not requested"},
    "loan_type": {
        "1": "Conventional",
        "2": "FHA insured",
        "3": "VA guaranteed",
        "4": "USDA/RHS or FSA guaranteed",
    },
    "loan_purpose": {
        "1": "Home purchase",
        "2": "Home improvement",
        "31": "Refinancing",
        "32": "Cash-out refinancing",
        "4": "Other purpose",
        "5": "Not applicable",
    },
    "lien_status": {"1": "Secured by first lien", "2": "Secured by subordinate lien"},
    "reverse_mortgage": {
        "1": "Reverse mortgage",
        "2": "Not reverse mortgage",
        EXEMPT: "Exempt",
    },
    "open_end_line_of_credit": {
        "1": "Open-end line of credit",
        "2": "Not open-end line of credit",
        EXEMPT: "Exempt",
    },
    "business_or_commercial_purpose": {
        "1": "Business or commercial purpose",
        "2": "Not business or commercial purpose",
        EXEMPT: "Exempt",
    },
    "occupancy_type": {
        "1": "Principal residence",
        "2": "Second residence",
        "3": "Investment property",
    },
    "applicant_credit_score_type": _SCORING_MODELS,
    "co_applicant_credit_score_type": {
        **_SCORING_MODELS,
        NO_CO_APPLICANT: "No co-applicant",
    },
}

# Feature engineering: long-tailed columns are log-transformed, and two categoricals are excluded.
LOG_MEASURES = ("loan_amount", "property_value", "income")
NON_FEATURE_CODES = ("preapproval", "reverse_mortgage")
MAX_LOAN_TO_VALUE = 200.0
DERIVED_FEATURES = (*(f"log_{name}" for name in LOG_MEASURES), LOAN_TO_VALUE)

# Fields of an uploaded file that are parsed as numeric; all others are categorical.
NUMERIC_FIELDS = (*MEASURES, *DERIVED_FEATURES, "interest_rate")

# Training settings.
SEED = 42
HOLDOUT_ROWS = 10_000
TRAINING_SAMPLE_ROWS = 300_000
TEST_FRACTION = 0.2
N_FOLDS = 5

# Minimum predicted probability for classifying a loan as approved.
APPROVAL_THRESHOLD = 0.65

# Columns to monitor, if present in the table.
MONITORED_INPUTS = (
    OUTCOME,
    "loan_amount",
    "property_value",
    "income",
    LOAN_TO_VALUE,
    "loan_purpose",
    "occupancy_type",
)
MONITORED_COLUMNS = (*MONITORED_INPUTS, PROBABILITY, DECISION)

# CSV files with arbitrary schemas may also include two columns that feature tables do not have.
FILE_MONITORED_COLUMNS = (*MONITORED_COLUMNS, "interest_rate", "property_type")

# Column pairs to swap when simulating drift to test monitoring, in order of preference.
SWAP_PAIRS = (
    ("loan_amount_log", "property_value_log"),
    ("loan_amount", "property_value"),
    ("income_log", LOAN_TO_VALUE),
    ("income", LOAN_TO_VALUE),
)
