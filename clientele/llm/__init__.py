"""Operations for preparing text corpora for language-model training.

Every operator takes DataFrames and column names and returns DataFrames; ``queries`` applies them to
the tables of a data folder.
"""
