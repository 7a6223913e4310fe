"""Tests for the chatpulse library."""
