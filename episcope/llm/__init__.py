"""Training-data operators: scoring, packing, deduplication, cleaning and counting of text documents."""
