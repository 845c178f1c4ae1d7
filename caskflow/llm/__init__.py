"""Training-data operators: formatting, scoring, filtering, matching, mixing and writing text corpora."""
