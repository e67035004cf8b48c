"""Test suite for logitloom."""
