"""Tests for the text preprocessing operators. All texts, pages and chat turns are synthetic."""
