"""Ten-year coronary risk analytics on Spark: profile, prepare, train, evaluate, score, monitor."""

__version__ = "0.1.0"
