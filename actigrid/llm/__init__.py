"""Operators for preparing text corpora at scale: filters, classifiers, de-duplication, search."""
