"""Preparing text corpora for language-model training: filter, deduplicate, clean, mix, order and pack.

Every operator is a DataFrame -> DataFrame function in its own module;
``odoflow.llm.jobs`` applies each of them to the tables of an export folder.
Nothing else in the library imports this package.
"""
