"""DataFrame operators: chunking, embedding, indexes, search, generation."""
