"""Tests for cohortkit.plans."""
