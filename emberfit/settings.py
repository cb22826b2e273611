"""Default settings for the three kinds of training run, and validation of caller-supplied settings."""

BATCH_SIZE = 100
WORKERS = 2

LINEAR_LEARNING_RATE = 0.1
LINEAR_STEPS = 30_000
ONLINE_STEPS = 100

CLASSIFIER_LEARNING_RATE = 0.01
CLASSIFIER_STEPS = 10_000
HIDDEN_UNITS = 100

# Decay rates for Adam's first and second moments, and the epsilon that prevents division by zero.
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8

# One example in twelve is held out for validation.
VALIDATION_ONE_IN = 12

# (weight, bias) pairs: initial values for reproducible training, and the two ground-truth models for synthetic data.
INITIAL_LINEAR_PARAMS = (0.5, 0.0)
TABLE_LINEAR_PARAMS = (0.68, 1.2)
FEED_LINEAR_PARAMS = (0.1, 0.3)

# A parameter whose magnitude exceeds this threshold is considered diverged.
DIVERGENCE_THRESHOLD = 1e12


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` naming the first setting that is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")
