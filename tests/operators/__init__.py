"""Tests for cohortkit.operators."""
