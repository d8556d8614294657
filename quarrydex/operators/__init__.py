"""DataFrame operators of the search engine: postings, hit-set algebra, routing, ranking, indexing."""
