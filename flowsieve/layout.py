"""Connection record schema: 41 positional numeric features followed by a class name."""

N_FEATURES = 41
N_FIELDS = N_FEATURES + 1
ALL_FEATURES = tuple(range(N_FEATURES))
FEATURE_COLUMNS = tuple(f"c{feature}" for feature in ALL_FEATURES)

# Only this exact class name maps to label 0. Any other value is an anomaly (label 1).
NORMAL_CLASS = "normal"

# Train/test split names.
TRAIN = "train"
TEST = "test"

# Scores at or above this value predict an anomaly, unless the model sets its own threshold.
DEFAULT_THRESHOLD = 0.5
