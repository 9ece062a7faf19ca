"""Preparing text corpora for language-model training: language, duplicates,
contamination, quality, licences, URL lists, mixing, sharding and archives."""
