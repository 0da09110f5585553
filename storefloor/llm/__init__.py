"""Preparation of text corpora, conversations and embeddings for training language models."""
