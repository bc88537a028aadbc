"""Signal vs. background classification of wide numeric tables on Spark."""

__version__ = "0.1.0"
