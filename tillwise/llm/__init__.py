"""Preparing text corpora for language-model training: quality rules and classification, near-duplicate
detection, fingerprints, language identification, URL lists, tokenising, packing, chat rendering and web
archives. Each module holds one operator and a ``run_*`` query that applies it to a folder of tables."""
