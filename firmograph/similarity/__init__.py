"""Company similarity: candidate generation, pairwise scoring and model training."""
