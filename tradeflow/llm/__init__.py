"""Operations on text corpora for training data: scoring, deduplication,
extraction, mixing, packing and storage of documents."""
