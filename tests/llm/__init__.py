"""Tests for the corpus operators. All texts, PII and credentials are synthetic."""
