"""Clean, deduplicate, tokenize and pack a text corpus for training language models."""
