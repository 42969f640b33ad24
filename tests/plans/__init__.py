"""Tests for ``officepulse.plans``."""
