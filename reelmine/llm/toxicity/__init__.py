"""Toxicity scoring trained by weak supervision from noisy labelling functions (voters)."""
