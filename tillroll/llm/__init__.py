"""Preparing text collections for training language models: removing
near-duplicates and repeated passages, filtering, mixing and token files.

Every job takes a DataFrame and the names of its id and text columns, reads
whole texts, and keeps its work on the executors.  The jobs that read a
folder of tables are in :mod:`tillroll.llm.jobs`.
"""
