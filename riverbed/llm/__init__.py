"""Operators that prepare text for training language models: archives, page
extraction, deduplication, decontamination, classifiers, secret scans,
tokenisation and token files. Each module's docstring states its method and how
nulls, empty texts, ties and repeated rows are treated."""
