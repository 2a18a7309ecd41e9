"""Tests for cohortkit.sources."""
