"""Tests for the songmart library."""
