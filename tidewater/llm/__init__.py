"""Operators that prepare text corpora for language-model training, each usable on any documents table."""
