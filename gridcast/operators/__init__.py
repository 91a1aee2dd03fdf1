"""Series operators: gaps, resampling, splits, baselines, scores, diagnostics and models."""
