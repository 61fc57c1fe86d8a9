"""Test suite for pricewright."""
