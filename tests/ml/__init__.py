"""Tests for cohortkit.ml."""
