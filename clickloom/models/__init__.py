"""Models trained on the stored tables. Each job records evaluation metrics alongside its output."""
