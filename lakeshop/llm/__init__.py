"""Operators for preparing language-model training text with Spark: quality rules, page
extraction, URL filters, near and exact duplicate removal, benchmark decontamination,
n-gram scoring, source mixing and token files.

Every operator takes and returns DataFrames; :mod:`lakeshop.llm.queries` applies each of
them to the tables of a data folder.
"""
