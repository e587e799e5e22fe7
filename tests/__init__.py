"""Tests for the tapehouse library."""
