"""Readmission model training, selection, evaluation and explanation with MLlib."""
