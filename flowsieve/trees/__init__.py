"""Decision trees: training with MLlib, batch inference and evaluation."""
