"""Tests for the earnwatch library."""
