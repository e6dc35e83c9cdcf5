"""Preparation of text corpora for language-model training: scans, deduplication,
language identification, search, archives and tokenisation over whole tables."""
