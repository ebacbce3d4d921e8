"""Column names and labels shared across the library."""

APPLICANT_ID = "sk_id_curr"
BUREAU_CREDIT_ID = "sk_id_bureau"
TARGET = "target"
ROW_NUMBER = "row_no"

FEATURES = "features"
COPY = "copy_no"
FOLD = "fold_no"

SOURCE = "source"
LABELLED_SOURCE = "train"
UNLABELLED_SOURCE = "test"

SET = "set_name"
TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"

MODEL = "model_name"
SCORE = "p"
RATING = "rating"
