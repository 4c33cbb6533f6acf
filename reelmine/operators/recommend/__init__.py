"""Rating prediction and recommendation: baseline, item-based filtering and matrix factorisation."""
