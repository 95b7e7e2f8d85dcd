"""Spark analytics for training programmes delivered over chat and in person."""

from chalkline.settings import Settings

__all__ = ["Settings"]
