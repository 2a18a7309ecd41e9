"""Tests for cohortkit.streaming."""
