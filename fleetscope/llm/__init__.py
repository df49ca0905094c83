"""Preparing training text at scale: near-duplicate removal, decontamination,
language identification, tokenisation, chat formatting, web-archive
derivatives and sharding.

Every operator takes DataFrames and column names and returns a DataFrame.
``jobs`` applies the operators to whole tables.
"""
