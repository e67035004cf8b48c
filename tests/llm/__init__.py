"""Tests for the corpus operators. All texts, pages and labels generated here are synthetic."""
