"""Preparation of text for language-model training: cleaning, de-duplication, search and packing."""
