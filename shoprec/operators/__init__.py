"""DataFrame operators: ratings, ids, summaries, splits, sketches and the ALS model."""
