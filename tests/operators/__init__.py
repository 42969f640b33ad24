"""Tests for ``officepulse.operators``."""
