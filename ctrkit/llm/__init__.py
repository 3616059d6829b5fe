"""Operators and jobs that prepare web text for language-model training."""
