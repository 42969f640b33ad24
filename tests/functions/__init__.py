"""Tests for ``officepulse.functions``."""
