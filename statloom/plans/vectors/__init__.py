"""Analysis of labelled embedding vectors: principal components and class separation."""
