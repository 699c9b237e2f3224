"""Overall survival from first treatment: survival curves, Cox models and their result tables."""
