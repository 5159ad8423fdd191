"""Load, maintain and analyse customer-support chat history with Spark."""

__version__ = "0.1.0"
