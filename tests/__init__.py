"""Tests for the library. All people, addresses and documents in the test data are fictional."""
