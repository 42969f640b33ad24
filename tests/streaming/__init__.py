"""Tests for ``officepulse.streaming``."""
