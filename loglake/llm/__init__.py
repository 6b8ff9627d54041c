"""Preparation of training text and embeddings: near-duplicates, repeats, toxicity, licences, archives, tokens."""
