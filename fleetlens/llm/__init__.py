"""Operations on text corpora for language-model training: de-duplication,
filtering, classification, search and mixing, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to the corpus tables (documents, benchmark, pages, embeddings, ...).
"""
