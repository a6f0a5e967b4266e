"""Operators that prepare text corpora for language-model training.

Fingerprints, token counts, sequence packing, language identification,
toxicity and quality models, near-duplicate removal, personal-data removal and
BPE encoding. Every operator takes a DataFrame of documents and names the id
and text columns it reads; other columns are ignored unless stated. ``queries``
holds the jobs of ``(spark, data_dir)`` that apply them to a corpus.
"""
