"""School and district accountability analytics on Apache Spark."""

from schoolmark.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
