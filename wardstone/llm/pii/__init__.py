"""Detection and redaction of personally identifiable information (PII).

``candidates`` generates overlapping spans and their features, ``model`` classifies them using
gradient-boosted trees and calibrated thresholds, and ``redaction`` applies both to documents.
``examples`` generates synthetic training data for when no labelled spans are available.
"""
