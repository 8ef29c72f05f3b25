"""Classifiers. Vocabulary-sized parameters are stored in DataFrames, so no model has to fit on one machine."""
