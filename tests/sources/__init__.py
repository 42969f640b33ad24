"""Tests for ``officepulse.sources``."""
