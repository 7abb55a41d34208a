"""Streaming and batch analytics for the activity events of an online-course platform."""

__version__ = "0.1.0"
