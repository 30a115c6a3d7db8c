"""Default column and split names."""

TEXT = "text"
LABEL = "emotion"
SPLIT = "split"
KEY = "example_id"

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)
HELD_OUT = (VALIDATION, TEST)
