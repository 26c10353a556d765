"""The hospital's business rules and reporting period, used as default job arguments."""

from datetime import date

# Label horizon and feature lookback windows, measured from the admission date.
READMISSION_DAYS = 30
RECENT_EMERGENCY_DAYS = 30
EMERGENCY_COUNT_MONTHS = 12
CONDITION_HISTORY_MONTHS = 24

# Minimum risk scores for the Amber and Red ratings.
AMBER_THRESHOLD = 0.5
RED_THRESHOLD = 0.75

# Sizes and limits.
TRAINING_ROWS_PER_CLASS = 500
BED_CAPACITY = 500
POSTCODE_MAX_LENGTH = 6
MIN_RELEASED_PATIENTS = 5

# The first and last day on record. Jobs never read the system clock, so reruns are reproducible.
FIRST_DAY = date(2010, 1, 1)
AS_OF = date(2024, 12, 31)

# Random seed for all sampling, fold assignment and synthetic data generation.
SEED = 42
