"""Tests for cohortkit.functions."""
