"""Machine learning models trained on papers, names and co-authorship."""
