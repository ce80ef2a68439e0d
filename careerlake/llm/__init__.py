"""Training-data preparation: filtering, de-duplication, mixing and packing of text corpora."""
