"""Tests for the cohortkit package."""
